"""Spark session helpers shared by the jobs: the session, the shared folder
for intermediate tables, and writing, reading and dropping such tables."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Intermediate tables this process wrote and has not dropped yet.
_written: dict[str, SparkSession] = {}


def get_session(app_name: str = "travel_cover", master: str | None = None) -> SparkSession:
    """Return a session configured for the engine's jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and skew-join handling splits hot keys such as a group contract's
    claims. The session time zone is UTC so request dates derive from UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as `spark.checkpoint.dir`
    names it. Only a session whose executors live in its own process may go
    without the setting; it then gets a fresh folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="travel_cover-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def intermediate_folder(spark: SparkSession) -> str:
    """A new folder name in the shared folder, deleted with what is written
    there when the process ends, or earlier by `drop_intermediate`."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/travel_cover-tables/{uuid.uuid4().hex}"
    _written[folder] = spark
    return folder


def write_intermediate(df: DataFrame) -> tuple[DataFrame, str]:
    """Write `df` once as a Parquet table in the shared folder; return the
    table read back and its folder, for `drop_intermediate`."""
    spark = df.sparkSession
    folder = intermediate_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def drop_intermediate(*folders: str) -> None:
    """Delete intermediate tables that this process wrote and nothing reads
    any more; any other folder is refused."""
    for folder in folders:
        spark = _written.pop(folder)
        jvm = spark.sparkContext._jvm or SparkSession.builder.getOrCreate().sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` once as a Parquet table in the shared folder and read
    it back, so a lost executor or a long plan does not force recomputation
    of everything upstream, and later stages see real sizes. The table is
    dropped when the process ends."""
    return write_intermediate(df)[0]


@atexit.register
def _drop_rest() -> None:
    for folder in list(_written):
        try:
            drop_intermediate(folder)
        except Exception:  # the session has already gone; its folder is the cluster's to expire
            return

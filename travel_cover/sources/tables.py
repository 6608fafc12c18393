"""Scans and sinks for the stored tables.

Every read applies the declared schema, so a table exported with other types
fails fast instead of flowing on with wrong ones. Writes go to a fresh folder
per version with a completion marker written last, because Parquet tables
cannot be updated in place and readers must never see half a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from travel_cover.model import COMMAND_SCHEMA, SCHEMAS, TABLE_ORDER, Portfolio

MARKER = "_VERSION_COMPLETE"
HIGHEST_IDS = "highest_ids"
HIGHEST_IDS_SCHEMA = "table_name string, highest_id long"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, stored_as: str | None = None) -> DataFrame:
    """Typed scan of one stored table under `root`, or of rows of it that are
    stored under another name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, stored_as or name))


def exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a table of this name is stored under `root`."""
    fs, path = _fs(spark, table_path(root, name))
    return bool(fs.exists(path))


def read_commands(spark: SparkSession, root: str) -> DataFrame:
    """Typed scan of the raw request table under `root`."""
    return spark.read.schema(COMMAND_SCHEMA).parquet(table_path(root, "commands"))


def load_portfolio(spark: SparkSession, root: str) -> Portfolio:
    """All ten stored tables of the portfolio under `root`, with the highest
    ids ever issued where a job that removes rows has kept them."""
    kept = None
    if exists(spark, root, HIGHEST_IDS):
        kept = spark.read.schema(HIGHEST_IDS_SCHEMA).parquet(table_path(root, HIGHEST_IDS))
    return Portfolio(**{name: read_table(spark, root, name) for name in TABLE_ORDER}, highest_ids=kept)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Create, append to, or replace one table; returns its path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path


def write_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write one table and return it as written, so nothing computes it again."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, root, name))


def write_long(spark: SparkSession, root: str, name: str, value: int) -> None:
    """Keep one number beside the tables under `root`."""
    write_table(spark.createDataFrame([(value,)], "value long").coalesce(1), root, name)


def read_long(spark: SparkSession, root: str, name: str) -> int:
    return spark.read.schema("value long").parquet(table_path(root, name)).first()[0]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a version folder carries its completion marker."""
    fs, path = _fs(spark, f"{folder.rstrip('/')}/{MARKER}")
    return bool(fs.exists(path))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker of a version folder, after all its tables."""
    fs, path = _fs(spark, f"{folder.rstrip('/')}/{MARKER}")
    fs.create(path, True).close()


def write_version(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table under `folder`, then the completion marker."""
    paths = {name: write_table(df, folder, name) for name, df in tables.items()}
    mark_complete(spark, folder)
    return paths


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    partitions: int = 8, quote: str = '"') -> DataFrame:
    """Typed read of one table from a live database, split into `partitions`
    parallel range reads on the table's id column (bounds come from one
    small MIN/MAX query), then cast to the declared schema. `quote` is the
    database's identifier quote (a backtick for MySQL)."""
    schema = SCHEMAS[name]
    ident = schema.fields[0].name
    props = dict(properties or {})
    column = f"{quote}{ident}{quote}"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {name}) b",
                             properties=props).first()
    if bounds is None or bounds[0] is None:
        raw = spark.read.jdbc(url, name, properties=props)
    else:
        raw = spark.read.jdbc(
            url, name, column=ident, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
            numPartitions=partitions, properties=props,
        )
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[raw[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table_jdbc(df: DataFrame, url: str, name: str, mode: str = "append",
                     properties: dict[str, str] | None = None) -> None:
    """Create, append to, or replace one table in a live database."""
    df.write.jdbc(url, name, mode=mode, properties=dict(properties or {}))

"""Running a stream in micro-batches that each write a folder of their own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from travel_cover.sources.tables import _fs, is_complete

BATCH_DIGITS = 12


def read_stream(spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A table under `root` as a file stream: a folder of Parquet files, or
    the single file `<name>.parquet` picked out of `root`."""
    fs, path = _fs(spark, f"{root.rstrip('/')}/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def run_until_caught_up(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append"
) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batches/{batch_id:0{BATCH_DIGITS}d}"


def last_batch(spark: SparkSession, out: str) -> int | None:
    """The number of the last completed batch. Batches complete one after the
    other from 0 on, so a search looks at few of them."""
    if not is_complete(spark, batch_folder(out, 0)):
        return None
    last, step = 0, 1
    while is_complete(spark, batch_folder(out, last + step)):
        last, step = last + step, step * 2
    while step > 1:
        step //= 2
        if is_complete(spark, batch_folder(out, last + step)):
            last += step
    return last

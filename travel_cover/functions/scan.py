"""Last value carried forward within a key, without a window per key.

A window partitioned by the key puts a hot key (one trip with a third of all
updates) in one task. Instead rows are range-partitioned on (key, order), so
a hot key spreads over many partitions; the value is carried inside each
partition, and what a partition inherits for its first key comes from a
table with at most two rows per partition (its first and last key). The
range-partitioned rows are tagged with their partition and written once, so
both passes see the same arrangement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.session import cut_lineage


def carry_forward(df: DataFrame, key: str, order: str, value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add `name`: the last non-null `value` of an earlier row (smaller
    `order`) with the same `key`, or null. `order` is unique within a key."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = cut_lineage(
        df.repartitionByRange(n, F.col(key).asc_nulls_last(), F.col(order).asc_nulls_last())
        .withColumn("_pid", F.spark_partition_id())
    )
    within = Window.partitionBy("_pid", key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = pinned.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    # Per partition and key: the key's last value there; only keys at a
    # partition's edges can continue into the next partition.
    edges = pinned.groupBy("_pid", key).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_last")
    )
    span = pinned.groupBy("_pid").agg(F.min(key).alias("_first_key"), F.max(key).alias("_last_key"))
    boundary = edges.join(span, "_pid").filter(
        (F.col(key) == F.col("_first_key")) | (F.col(key) == F.col("_last_key"))
    ).select("_pid", key, "_last")
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    inherited = boundary.withColumn("_in", F.last("_last", ignorenulls=True).over(earlier)).select(
        "_pid", key, "_in"
    )
    out = local.join(inherited, ["_pid", key], "left").withColumn(name, F.coalesce("_local", "_in"))
    return out.drop("_pid", "_local", "_in")

"""Global ranks without a single-partition window.

A window with no partition key pulls every row into one task. Instead, rows
are range-partitioned and sorted on the sort key, each row is tagged with its
partition and its place inside it, and the tagged rows are written once to
the checkpoint folder (range boundaries come from sampling, so two unpinned
evaluations could disagree). Each row's rank is then its place inside its
partition plus the row counts of all earlier partitions. The count
table has one row per partition, so broadcasting it is bounded by
configuration, not by data.

The sort key must be a total order (end it with a unique id) for ranks to be
reproducible. Plain column names sort ascending with nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.session import cut_lineage

_LOW_BITS = 33


def _sort_names(order: list[Column | str]) -> list[Column]:
    return [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order]


def global_position(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    base: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` = base + 1-based rank of each row under `order`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = _sort_names(order)
    # Range partitioning samples its input before shuffling it, which would
    # evaluate the input twice; a persisted copy serves both passes. Ranks do
    # not depend on it: if a cached block is lost and recomputed, its rows
    # still land in the ranges fixed by the sample, and the tags are taken
    # after sorting each range.
    staged = df.persist()
    # Right after the sort, this id is (partition index << 33) + row number.
    pinned = cut_lineage(
        staged.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    staged.unpersist()
    tagged = pinned.select(
        "*",
        F.shiftright("_mid", _LOW_BITS).alias("_pid"),
        (F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1) + 1).alias("_rn"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    base_col = base if isinstance(base, Column) else F.lit(base)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (base_col + F.col("_off") + F.col("_rn")).cast("long")
    )
    return out.drop("_mid", "_pid", "_rn", "_off")


def small_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Rank rows of a result bounded by a fixed dimension (a dozen regions,
    a handful of claim types, one row per calendar month), where one task is
    the cheapest plan."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_sort_names(order))).cast("long"))


# Consecutive values of a long key per block; one row of the prefix table per
# non-empty block, so it stays small while each block's window stays bounded.
BLOCK_BITS = 20


def rank_by_long(df: DataFrame, key: str, name: str, base: Column | int = 0) -> DataFrame:
    """Add `name` = base + 1-based rank of each row by a unique, non-null
    long `key`, without sampling or writing: rows are numbered inside blocks
    of 2^20 consecutive key values and shifted by the row counts of all
    lower blocks."""
    blocked = df.withColumn("_block", F.shiftright(F.col(key), BLOCK_BITS))
    numbered = blocked.withColumn("_rn", F.row_number().over(Window.partitionBy("_block").orderBy(key)))
    # Counted from the numbered rows, so both branches share one shuffle.
    counts = numbered.groupBy("_block").agg(F.max("_rn").alias("_cnt"))
    offsets = counts.select(
        "_block",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    base_col = base if isinstance(base, Column) else F.lit(base)
    out = numbered.join(offsets, "_block").withColumn(name, (base_col + F.col("_off") + F.col("_rn")).cast("long"))
    return out.drop("_block", "_rn", "_off")

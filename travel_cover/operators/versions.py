"""What changed between two versions of the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_cover.model import FIRST_COLUMN, Portfolio


def count_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: rows_before, removed, inserted, updated, rows_after, highest_id.

    Rows are compared by a hash of all their columns, so only ids and hashes are
    shuffled, once. A row counts as updated when its id stays and a value
    differs. Rows that repeat an id are matched with equal ones first.
    """
    columns = [c for c in before.columns if c in after.columns]

    def hashed(rows: DataFrame, old: int) -> DataFrame:
        # The hash skips nulls, so it also takes which values are null.
        whole = F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
        return rows.select(F.col(key).alias("id"), whole.alias("row"), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    rows = hashed(before, 1).unionByName(hashed(after, 0)).repartition("id")
    per_row = rows.groupBy("id", "row").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    per_id = per_row.groupBy("id").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.sum(F.least("old", "new")).alias("same")
    ).withColumn("kept", F.least("old", "new"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.expr(column)), F.lit(0))

    return per_id.agg(
        total("old").alias("rows_before"), total("old - kept").alias("removed"), total("new - kept").alias("inserted"),
        total("kept - same").alias("updated"), total("new").alias("rows_after"), F.max("id").alias("highest_id"),
    )


def compare_portfolios(before: Portfolio, after: Portfolio, *names: str) -> DataFrame:
    """`count_changes` of each of the tables `names`, with its table_name."""
    return reduce(DataFrame.unionByName, [
        count_changes(before.table(name), after.table(name), FIRST_COLUMN[name]).select(F.lit(name).alias("table_name"), "*")
        for name in names
    ])

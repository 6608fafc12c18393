"""Joins and groups whose tasks hold a bounded number of rows.

Rows are dealt by key into as many partitions as their number asks for, so what
a task sorts or groups does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task groups or looks others up in.
TASK_ROWS = 1 << 20
#: Rows of a table that is sent to every task instead.
SMALL_ROWS = 1 << 16


def dealt(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """`df` dealt by `key` for a table of about `rows` rows. Tables dealt for
    the same number by the same key meet without moving again."""
    return df.repartition(1 + rows // TASK_ROWS, *key)


def look_up(df: DataFrame, table: DataFrame, key: str, how: str, df_rows: int, table_rows: int) -> DataFrame:
    """`df` joined to `table`, which has few rows per key. A task holds only its
    part of `table`; rows of `df` pass by, however many share a key."""
    if table_rows <= SMALL_ROWS:
        return df.join(F.broadcast(table), key, how)
    rows = max(df_rows, table_rows)
    return dealt(df, rows, key).join(dealt(table, rows, key).hint("shuffle_hash"), key, how)

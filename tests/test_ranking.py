"""The distributed rank helpers give the same ranks as a single window, on
rows made up for the test (many ties in the first key, sparse ids)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from travel_cover.functions.ranking import global_position, rank_by_long


def _rows(spark):
    rng = random.Random(11)
    ids = rng.sample(range(1, 10_000_000), 2000)
    return spark.createDataFrame([(i, rng.choice([0, 0, 0, 5, 7, None])) for i in ids], "id long, paid int")


def test_global_position_matches_window(spark):
    df = _rows(spark)
    order = [F.col("paid").desc_nulls_last(), F.col("id").asc_nulls_last()]
    got = {r.id: r.position for r in global_position(df, order, partitions=16).collect()}
    want = {r.id: r.position for r in df.withColumn("position", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_rank_by_long_matches_window(spark):
    df = _rows(spark)
    got = {r.id: r.rank for r in rank_by_long(df, "id", "rank", base=100).collect()}
    want = {r.id: 100 + r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy("id"))).collect()}
    assert got == want

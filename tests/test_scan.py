"""Carry-forward equals a plain per-key window, including for one hot key
spread over many partitions (rows made up for the test)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from travel_cover.functions.scan import carry_forward


def test_carry_forward_matches_window(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 3001):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 60)
        value = rng.choice([None, None, "a", "b", "c"])
        rows.append((key, seq, value))
    df = spark.createDataFrame(rows, "k long, seq long, v string")
    got = {r.seq: r.before for r in carry_forward(df, "k", "seq", "v", "before", partitions=16).collect()}
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.seq: r.before for r in df.withColumn("before", F.last("v", ignorenulls=True).over(w)).collect()}
    assert got == want

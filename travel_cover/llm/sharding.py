"""Shards of bounded size by extendible hashing.

A shard is all documents whose hashed id begins with certain bits. Starting
from no bits, only shards above the byte limit are split on one more bit, so
the directory is deep where documents are large and shallow elsewhere, and a
document's shard follows from its id alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.session import cut_lineage

SHARD_BYTES = 64 << 20
#: Bits that one pass over the sizes looks ahead.
STEP = 8


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """A row per row of `docs`: doc_id, n_bytes of the text, shard (the bits,
    empty if all fits in one), shard_bytes and shard_documents.

    No shard exceeds `shard_bytes`, except one that holds a single id, which
    no bit can split. Null texts have no bytes; rows without an id are placed
    by their text; repeated rows share a shard; other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("long"))).otherwise(F.xxhash64(text)).alias("hash"),
    )
    left = cut_lineage(rows)
    placed, depth = [], 0
    while True:
        reach = depth + STEP
        cells = left.groupBy(F.shiftrightunsigned("hash", 64 - reach).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("documents"),
            F.min("hash").alias("low"), F.max("hash").alias("high"),
        )
        # Every cell belongs to one shard of each depth; at most 2^STEP cells meet in one.
        levels = cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(reach))).alias("depth"))
        levels = levels.withColumn("bits", F.expr(f"shiftrightunsigned(cell, {reach} - depth)"))
        shard = Window.partitionBy("depth", "bits")
        sized = levels.select(
            "cell", "depth", "bits", F.sum("bytes").over(shard).alias("shard_bytes"),
            F.sum("documents").over(shard).alias("shard_documents"),
            (F.min("low").over(shard) == F.max("high").over(shard)).alias("single"),
        )
        fitting = sized.filter((F.col("shard_bytes") <= shard_bytes) | F.col("single"))
        leaves = cut_lineage(fitting.groupBy("cell").agg(
            F.min_by(F.struct("depth", "bits", "shard_bytes", "shard_documents"), "depth").alias("leaf")
        ))
        found = left.withColumn("cell", F.shiftrightunsigned("hash", 64 - reach)).join(leaves, "cell", "left")
        placed.append(found.filter("leaf IS NOT NULL").select(
            "doc_id", "n_bytes", F.expr("right(lpad(bin(leaf.bits), 64, '0'), leaf.depth)").alias("shard"),
            "leaf.shard_bytes", "leaf.shard_documents",
        ))
        left = cut_lineage(found.filter("leaf IS NULL").select("doc_id", "n_bytes", "hash"))
        depth = reach
        if left.isEmpty():
            return reduce(DataFrame.unionByName, placed)

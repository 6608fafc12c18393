"""Largest inner products through randomly rotated one-bit codes.

Every vector is rotated at random into a space of several times its dimensions
and kept as the signs of its coordinates there, its norm and the share of it
that the signs capture. An inner product estimated from the signs is wrong by at
most a bound that holds with near certainty. The vectors that look best are
compared exactly first; after that only those whose upper bound reaches the k-th
best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.session import cut_lineage

NEIGHBOURS = 20
#: Width of the error bound in standard deviations.
BOUND = 4.0
#: Signs kept for every dimension of a vector; more of them narrow the bound.
SIGNS = 8
#: Vectors of a task and queries that it compares at once; they fix its memory.
BLOCK, QUERY_BLOCK = 8192, 512

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=4)
def rotation(dimensions: int, signs: int = SIGNS, seed: int = 7) -> np.ndarray:
    """A random rotation into `signs` times as many dimensions, the same in
    every task."""
    size = dimensions * signs
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, dimensions)))
    return (q * np.sign(np.diag(r))).T


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Norms of the rows, also where the squares of components leave the range
    of doubles."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.linalg.norm(vectors / largest[:, None], axis=1)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, norms and captured shares of the rows of `vectors`."""
    norms = lengths(vectors)
    turned = (vectors / norms[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def highest_products(codes: np.ndarray, norms: np.ndarray, shares: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Upper bounds of the inner products of queries of length 1 (rows) with
    coded vectors."""
    turned = queries @ rotation(queries.shape[1])
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    signs *= (norms / shares / np.sqrt(size)).astype(np.float32)[:, None]
    error = BOUND * np.sqrt(np.maximum(1 - shares**2, 0) / max(size - 1, 1)) / shares + 1e-5
    highest = turned.astype(np.float32) @ signs.T
    highest += (norms * error).astype(np.float32)
    return highest


def _nearest(vectors: np.ndarray, ids: np.ndarray, coded: tuple, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """(query_id, vec_id, score) of each query's best k rows of a block."""
    codes, norms, shares = coded
    scale, units = norms.max(), queries / lengths(queries)[:, None]
    highest = highest_products(codes, norms / scale, shares, units)
    highest[query_ids[:, None] == ids] = -np.inf  # a query is no candidate of its own
    first = np.argpartition(highest, -k, axis=1)[:, -k:] if len(ids) > k else None
    for i, query in enumerate(queries):
        least = -np.inf if first is None else np.float32(((vectors[first[i]] / scale) @ units[i]).min())
        near = np.flatnonzero((highest[i] >= least) & (highest[i] > -np.inf))
        scores = (vectors[near] * query).sum(axis=1)  # row by row, so equal vectors tie exactly
        best = np.lexsort((ids[near], -scores))[:k]
        yield np.full(len(best), query_ids[i]), ids[near][best], scores[best]


def _matrix(cell: bytes, d: int) -> np.ndarray:
    return np.frombuffer(cell, np.float64).reshape(-1, d)


def _parts(table: DataFrame, size: int) -> dict[int, int]:
    """How many blocks of about `size` vectors there are for each length."""
    return {row["d"]: -(-row["count"] // size) for row in table.groupBy("d").count().collect()}


def _of_length(parts: dict[int, int]) -> Column:
    """The number of blocks for a row's length `d`."""
    return F.coalesce(F.create_map(*[F.lit(x) for item in parts.items() for x in item])[F.col("d")] if parts else F.lit(1), F.lit(1))


def _blocks(table: DataFrame, parts: dict[int, int]) -> DataFrame:
    """Gather (d, vec_id, embedding) rows into rows of many vectors of equal
    length: block, ids and packed vectors."""
    return table.withColumn("block", F.pmod(F.xxhash64("vec_id"), _of_length(parts))).groupBy("d", "block").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("members")
    ).mapInArrow(_pack, "d int, block long, ids binary, vectors binary")


def _pack(batches: Batches) -> Batches:
    for batch in batches:
        for d, block, members in zip(batch.column("d").to_pylist(), batch.column("block").to_pylist(), batch.column("members")):
            ids = members.values.field("vec_id").to_numpy()
            vectors = members.values.field("embedding").flatten().to_numpy()
            yield pa.RecordBatch.from_pydict({
                "d": pa.array([d], pa.int32()), "block": pa.array([block], pa.int64()),
                "ids": [ids.astype(np.int64).tobytes()], "vectors": [vectors.astype(np.float64).tobytes()],
            })


def nearest_neighbours(table: DataFrame, query_every: int = 20, k: int = NEIGHBOURS) -> DataFrame:
    """For every vector whose vec_id is divisible by `query_every`, the `k`
    others with the largest inner products.

    Returns query_id, rank (from 1), vec_id and score, computed in double
    precision on the original vectors; ties go to the smaller vec_id. Vectors
    that are null, all zero, or hold null or non-finite components take no
    part, nor do rows without an id. Vectors of different lengths are not
    compared. Rows repeated under one vec_id count once, with the smallest of
    their vectors in the order of arrays.
    """
    valid = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    valid = cut_lineage(valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("d", F.size("embedding")))
    parts = _parts(valid, BLOCK)
    vectors = _blocks(valid, parts)
    asking = valid.filter(F.col("vec_id") % query_every == 0)
    queries = _blocks(asking, _parts(asking, QUERY_BLOCK)).select(
        "d", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    # Every block of vectors gets the queries of its length and a place of its own.
    places = max(1, sum(parts.values()))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), _of_length(parts) - F.lit(1).cast("long"))))
    vectors, queries = (side.repartition(places, "d", "block") for side in (vectors, queries))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            coded, of = None, None
            for d, ids, cell, query_ids, query_cell in zip(*(c.to_pylist() for c in batch.columns)):
                own = _matrix(cell, d)
                if of != cell:
                    coded, of = encode(own), cell
                found = list(_nearest(
                    own, np.frombuffer(ids, np.int64), coded, _matrix(query_cell, d), np.frombuffer(query_ids, np.int64), k
                ))
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    met = vectors.join(queries, ["d", "block"]).select("d", "ids", "vectors", "query_ids", "queries")
    best = met.mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )

"""Near-duplicate documents by min-max hashing.

Under each random permutation of all shingles a set keeps both its smallest and
its largest value. Two sets agree in either with a probability equal to their
Jaccard similarity, so one permutation gives two places of a signature. Places
are joined to bands; similar sets agree in a whole band almost surely, other
sets hardly ever. Sets that meet in a band are confirmed on their full shingles,
and links followed to components, see `set_links`.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.llm.set_links import Batches, groups_of_documents, linked_sets, sets_of, shared_tokens
from travel_cover.llm.shingles import in_slices, mix, set_key, shingle_sets, smallest_alike
from travel_cover.session import cut_lineage, drop_intermediate, write_intermediate

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
#: How often two sets of just the wanted similarity may share no band.
MISSED = 1e-5
#: Permutations at most; more allow longer bands, which fewer other sets share.
PERMUTATIONS = 112
#: Shingles hashed at once under all permutations.
PIECE = 1 << 12


def banding(percent: int) -> tuple[int, int]:
    """(bands, places in each) for a similarity: the longest bands for which
    the permutations suffice. An even number, half of smallest values."""
    best = None
    for places in range(1, 33):
        agree = (percent / 100) ** places
        bands = 1 if agree == 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))
        bands += bands % 2
        if best is None or bands * places <= 2 * PERMUTATIONS:
            best = bands, places
    return best


def _signature(shingles: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest value under each permutation, which is a
    multiplication of the shingles' upper halves by an odd factor."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(factors), 0xFFFFFFFF, np.uint32), np.zeros(len(factors), np.uint32)
    for start in range(0, len(values), PIECE):
        moved = factors[:, None] * values[None, start : start + PIECE]
        np.minimum(low, moved.min(axis=1), out=low)
        np.maximum(high, moved.max(axis=1), out=high)
    return low, high


def _bands(size: int, percent: int) -> Callable[[Batches], Batches]:
    """(doc_id, set_key, n_shingles, bands) of every row; sets too small to have
    a similar one have no bands."""
    bands, places = banding(percent)
    factors = np.random.default_rng(20260501).integers(0, 1 << 31, bands * places // 2, np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            keys, sizes, signatures = [], [], []
            for s in shingle_sets(batch.column("text"), size):
                keys.append(set_key(s) if len(s) else None)
                sizes.append(len(s))
                if len(s) >= smallest_alike(percent):
                    signatures.append(np.concatenate(_signature(s, factors)))
            values = np.array(signatures, np.uint64).reshape(-1, bands, places)
            tokens = np.tile(np.arange(bands, dtype=np.uint64), (len(values), 1))
            for place in range(places):
                tokens = mix(tokens * np.uint64(31) + values[:, :, place])
            has = np.array(sizes, np.int64) >= smallest_alike(percent)
            offsets = np.concatenate([[0], np.cumsum(has * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "set_key": pa.array(keys, pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens.reshape(-1).view(np.int64))),
            })

    return run


def min_max_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs`.

    `component_id` is the smallest doc_id reachable through pairs of documents
    whose sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `similar_percent`; `kept` marks the document with that id. A pair just
    at the limit is overlooked with probability `MISSED`, unless others connect
    it; nothing below the limit is linked. A document without words (null, empty
    or blank text) is alone and kept; rows without a doc_id have no component
    and are kept. Repeated rows are answered once each. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = cut_lineage(texts.mapInArrow(
        _bands(shingle_words, similar_percent), "doc_id long, set_key long, n_shingles long, bands array<long>"
    ))
    named = described.filter("doc_id IS NOT NULL AND size(bands) > 0").dropDuplicates(["set_key"])
    index, index_folder = write_intermediate(shared_tokens(
        named.select(F.explode("bands").alias("token"), "set_key", F.col("n_shingles").alias("n"))
    ))
    texts = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    sets, set_folder = write_intermediate(
        sets_of(texts, described, index.select("set_key").distinct(), shingle_words)
    )
    components = linked_sets(index, sets, similar_percent)
    drop_intermediate(index_folder, set_folder)
    groups = groups_of_documents(described.drop("bands"), components)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

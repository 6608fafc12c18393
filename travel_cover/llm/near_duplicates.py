"""Groups of near-duplicate documents by an exact Jaccard join on word
shingles.

Two texts that share enough shingles must share some of their first ones under
any common order, so only a prefix of each set is indexed:

1. Equal sets are one set from here on, whatever the number of copies.
2. Most texts share at most a passage with others. A prefix extended by half
   must share a number of its shingles, not just one; sets that fail this have
   no similar partner and leave here.
3. Shingles still frequent among prefixes (boilerplate, quoted passages, large
   groups of copies) move to the end of the order, so that prefixes fill with
   rare ones, which are indexed alone.
4. A prefix that still reaches frequent shingles is extended, and these are
   indexed in pairs: with m classes of frequent shingles and m + 1 shared ones,
   two of one class are shared.
5. Sets that meet in the index are verified and their links followed to
   components, see `set_links`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.llm.set_links import describe_sets, groups_of_documents, linked_sets, sets_of, shared_tokens
from travel_cover.llm.shingles import in_slices, mix, set_key, shingle_sets, smallest_alike
from travel_cover.session import cut_lineage, drop_intermediate, write_intermediate

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Prefix entries from which a shingle counts as frequent.
FREQUENT = 4
#: Frequent shingles sent to every task: fewer than 2^20 in each count, since
#: the threshold rises to this fraction of all prefix entries (8 MB).
FREQUENT_BITS = 20
#: Index entries that a task hands over at once.
PART_ROWS = 1 << 16

Batches = Iterator[pa.RecordBatch]


def _missing(n: int, percent: int) -> int:
    """How many of n shingles a similar set may lack."""
    return n - -(-percent * n // 100)


def _extra(n: int, percent: int) -> int:
    """Shingles that a set of n indexes beyond its prefix to rule out partners."""
    return _missing(n, percent) // 2 + 1


def _pairs_of_frequent(late: np.ndarray, n: int, spare: int, percent: int) -> list[np.ndarray]:
    """Index entries for the frequent shingles `late` of a set of n, of which
    `spare` may be missing in a similar set.

    Sizes fall into bands as wide as similar sets may differ, so these lie in
    the same band or in neighbouring ones and each set is entered for its own
    and the next. The band fixes the number of classes, less than the shingles
    that similar sets share. Sets so small that they may share a single shingle
    enter each one as well.
    """
    out = [late[: spare + 1]] if n * percent <= 100 else []
    step = 100 / percent
    own = int(math.log(n) / math.log(step) + 1e-9) if percent < 100 else 0
    for band in (own, own + 1):
        classes = max(1, int(0.3 * step ** (band - 1)))
        used = late[: spare + classes + 1]
        kind = mix(used + np.uint64(band)) % np.uint64(classes)
        order = np.lexsort((used, kind))
        used, kind = used[order], kind[order]
        for apart in range(1, len(used)):
            same = kind[apart:] == kind[:-apart]
            if not same.any():
                break
            out.append(mix(used[:-apart][same] * np.uint64(3) + mix(used[apart:][same] + np.uint64(band))))
    return out


def _in_parts(**columns: np.ndarray) -> Batches:
    """Batches of few rows, which Spark holds outside its heap."""
    for low in range(0, len(columns["token"]), PART_ROWS):
        yield pa.RecordBatch.from_pydict({name: values[low : low + PART_ROWS] for name, values in columns.items()})


def _extended_prefixes(size: int, percent: int) -> Callable[[Batches], Batches]:
    """(token, set_key) of every set's extended prefix; a task names equal sets once."""

    def run(batches: Batches) -> Batches:
        done: set[int] = set()
        for batch in in_slices(batches):
            tokens, keys = [], []
            for s in shingle_sets(batch.column("text"), size):
                if len(s) < smallest_alike(percent) or (key := set_key(s)) in done:
                    continue
                done.add(key)
                tokens.append(s[: _missing(len(s), percent) + _extra(len(s), percent)])
                keys.append(key)
            if keys:
                yield from _in_parts(
                    token=np.concatenate(tokens).view(np.int64),
                    set_key=np.repeat(np.array(keys, np.int64), [len(t) for t in tokens]),
                )

    return run


def _entries(percent: int, frequent: np.ndarray | None) -> Callable[[Batches], Batches]:
    """Index entries (token, set_key, n) of every set. Without `frequent`, all
    shingles are rare."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            tokens, sizes, lengths = [], [], []
            for value in batch.column("shingles"):
                s = np.asarray(value.values).view(np.uint64)
                prefix = _missing(len(s), percent) + 1
                rare = late = s
                if frequent is not None:
                    half = (s >> np.uint64(32)).astype(np.uint32)
                    is_late = frequent[np.minimum(np.searchsorted(frequent, half), len(frequent) - 1)] == half
                    rare, late = s[~is_late], s[is_late]
                entries = [rare[:prefix]]
                if len(rare) < prefix:
                    entries += _pairs_of_frequent(late, len(s), prefix - 1 - len(rare), percent)
                tokens += entries
                sizes.append(len(s))
                lengths.append(sum(map(len, entries)))
            if sizes:
                yield from _in_parts(
                    token=np.concatenate(tokens).view(np.int64),
                    set_key=np.repeat(batch.column("set_key").to_numpy(), lengths),
                    n=np.repeat(np.array(sizes, np.int64), lengths),
                )

    return run


def _frequent_shingles(sets: DataFrame, percent: int) -> np.ndarray:
    """The upper halves of shingles held by many prefixes, counted over all
    sets. Shingles that share an upper half are late in the order together."""
    entries = sets.agg(F.sum(F.ceil(F.size("shingles") * (100 - percent) / 100) + 1)).first()[0] or 0
    least = max(FREQUENT, entries >> FREQUENT_BITS)
    rows = (
        sets.mapInArrow(_entries(percent, None), "token long, set_key long, n long")
        .groupBy(F.shiftright("token", 32).cast("int").alias("half")).count()
        .filter(F.col("count") > least).select("half").toArrow()
    )
    return np.sort(np.append(rows["half"].to_numpy().view(np.uint32), np.uint32(0)))


def _with_possible_partner(texts: DataFrame, described: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The keys of sets whose extended prefix shares enough shingles with
    others. A smaller partner has a shorter extension, which sets the number."""
    missing = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    rows = described.agg(F.sum(missing + F.floor(missing / 2) + 1)).first()[0] or 0
    tokens = texts.mapInArrow(_extended_prefixes(shingle_words, percent), "token long, set_key long")
    shared = shared_tokens(tokens, int(rows))
    smaller = F.ceil(F.col("n") * percent / 100)
    least = F.floor((smaller - F.ceil(smaller * percent / 100)) / 2) + 1
    sizes = described.groupBy("set_key").agg(F.first("n_shingles").alias("n"))
    return shared.groupBy("set_key").count().join(sizes, "set_key").filter(F.col("count") >= least).select("set_key")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    `component_id` is the smallest doc_id reachable through pairs of documents
    whose shingle sets have a Jaccard similarity of at least `similar_percent`
    (50 to 100). A document without words (null, empty or blank text) has no
    shingles and is alone; rows without a doc_id have no component. Repeated
    rows are answered once each. Other columns are ignored.
    """
    if not 50 <= similar_percent <= 100:
        raise ValueError("similar_percent must lie between 50 and 100")
    described = cut_lineage(describe_sets(docs, shingle_words))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )
    keys, key_folder = write_intermediate(_with_possible_partner(texts, described, shingle_words, similar_percent))
    sets, set_folder = write_intermediate(sets_of(texts, described, keys, shingle_words))
    frequent = _frequent_shingles(sets, similar_percent)
    index, index_folder = write_intermediate(
        shared_tokens(sets.mapInArrow(_entries(similar_percent, frequent), "token long, set_key long, n long")).distinct()
    )
    components = linked_sets(index, sets, similar_percent)
    drop_intermediate(key_folder, set_folder, index_folder)
    return groups_of_documents(described, components)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each near-duplicate group, one with the smallest
    doc_id; documents without words or without an id all stay.

    Rows are judged one by one: of copies under one doc_id a single row stays,
    and different texts under one doc_id do not share their fate.
    """
    number = "row"
    while number in (c.lower() for c in docs.columns):
        number += "_"
    # Written once, so that every later read finds the same number on a row.
    rows = cut_lineage(docs.withColumn(number, F.monotonically_increasing_id()))
    named = rows.filter("doc_id IS NOT NULL")
    groups = near_duplicate_groups(named.select(F.col(number).alias("doc_id"), "text"))
    first = groups.select(F.col("doc_id").alias(number), "component_id").join(
        named.select(number, F.col("doc_id").cast("long")), number
    ).groupBy("component_id").agg(F.min(F.struct("doc_id", number)).alias("first")).select(f"first.{number}")
    return named.join(first, number, "left_semi").unionByName(rows.filter("doc_id IS NULL")).drop(number)

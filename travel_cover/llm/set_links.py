"""The shingle sets of documents, and links between similar ones that meet in an
index.

An index of (token, set_key, n) names the sets that may be similar: those that
share a token. Links join every two of them whose Jaccard similarity reaches a
percentage, or at least connect the two through others:

1. Candidates are first compared by parity sketches, a few bits a shingle.
   Sketches never differ in more bits than the sets differ in shingles, so no
   similar pair is lost, and few whole sets need to be moved.
2. Every token first compares its sets with a few of them only, the pivots, and
   each set is verified against the closest of these. Groups of copies fall into
   one component this way.
3. What remains are tokens whose sets lie in different components. These sets
   are put in blocks of bounded size and compared block against block, by
   sketches and then, where these leave a doubt, as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.functions.components import connected_components
from travel_cover.llm.shingles import differing_bits, in_slices, parity_sketch, set_key, shingle_sets
from travel_cover.session import cut_lineage, drop_intermediate, write_intermediate

#: Members of an index entry that all others are first compared with.
PIVOTS = 8
#: Shingles in a block of sets that are compared together.
BLOCK_SHINGLES = 1 << 14
#: Index rows that a task sorts at once.
SORTED_ROWS = 1 << 20

Batches = Iterator[pa.RecordBatch]


def _describe(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "set_key": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            })

    return run


def describe_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, set_key, n_shingles) for every row; set_key is null without words."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_describe(shingle_words), "doc_id long, set_key long, n_shingles long")


def _whole_sets(size: int) -> Callable[[Batches], Batches]:
    """(set_key, shingles) of each text."""

    def run(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            for low in range(0, len(sets), 500):
                part = sets[low : low + 500]
                yield pa.RecordBatch.from_pydict({
                    "set_key": pa.array([set_key(s) for s in part], pa.int64()),
                    "shingles": pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64())),
                })

    return run


def sets_of(texts: DataFrame, described: DataFrame, keys: DataFrame, shingle_words: int) -> DataFrame:
    """(set_key, shingles) of one text for each of the sets `keys`."""
    holders = described.filter("doc_id IS NOT NULL").join(keys, "set_key", "left_semi")
    holders = holders.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    found = texts.join(holders, "doc_id", "left_semi").mapInArrow(
        _whole_sets(shingle_words), "set_key long, shingles array<long>"
    )
    return found.join(keys, "set_key", "left_semi").dropDuplicates(["set_key"])


def shared_tokens(index: DataFrame, rows: int | None = None) -> DataFrame:
    """Rows of tokens that different sets have; no others lead anywhere. With
    the expected number of `rows`, a task sorts about `SORTED_ROWS` of them."""
    if rows is not None:
        index = index.repartition(1 + rows // SORTED_ROWS, "token")
    same = Window.partitionBy("token")
    ends = {"low": F.min("set_key").over(same), "high": F.max("set_key").over(same)}
    return index.withColumns(ends).filter("low != high").drop("low", "high")


def groups_of_documents(described: DataFrame, components: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) from the sets' components."""
    placed = described.join(components, "set_key", "left").withColumn("group", F.coalesce("component", "set_key"))
    smallest = placed.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return placed.join(smallest, "group", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("component_id"),
    )


def _near_pivots(percent: int) -> Callable[[Batches], Batches]:
    """Of pairs with sizes n, m and sketches x, y those that may be similar,
    with the number of bits in which they differ."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            n, m = batch.column("n").to_numpy(), batch.column("m").to_numpy()
            apart = np.array([
                differing_bits(*(np.frombuffer(sketch.as_py(), np.uint64)[None, :] for sketch in pair))[0, 0]
                for pair in zip(batch.column("x"), batch.column("y"))
            ], np.int64)
            keep = pa.array(apart * (100 + percent) <= (n + m) * (100 - percent))
            yield pa.RecordBatch.from_pydict({
                "a": batch.column("a"), "b": batch.column("b"), "apart": pa.array(apart),
            }).filter(keep)

    return run


def _candidates(
    left: list[np.ndarray], n: np.ndarray, right: list[np.ndarray], m: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of sketches in `left` and `right`, of sets with sizes n
    and m, that may belong to similar sets."""
    widths, others = np.array([len(x) for x in left]), np.array([len(y) for y in right])
    for other in np.unique(others):
        js = np.flatnonzero(others == other)
        y = np.stack([right[j] for j in js])
        for width in np.unique(widths[(widths <= 2 * other) & (2 * widths >= other)]):
            rows = np.flatnonzero(widths == width)
            step = max(1, (1 << 18) // y.size)
            for low in range(0, len(rows), step):
                part = rows[low : low + step]
                apart = differing_bits(np.stack([left[i] for i in part]), y)
                a, b = n[part][:, None], m[js][None, :]
                i, j = np.nonzero(
                    (apart * (100 + percent) <= (a + b) * (100 - percent))
                    & (np.minimum(a, b) * 100 >= np.maximum(a, b) * percent)
                )
                yield part[i], js[j]


def _doubtful(percent: int) -> Callable[[Batches], Batches]:
    """For pairs of blocks the sets in them that may be similar to a set of
    another component in the other block; none: the pair is left out."""

    def fields(sets: pa.StructArray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        sketches = [np.frombuffer(x, np.uint64) for x in sets.field("sketch").to_pylist()]
        return sketches, *(sets.field(name).to_numpy() for name in ("n", "component", "set_key"))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for pair in range(len(batch)):
                x, n, c, keys = fields(batch.column("sets")[pair].values)
                y, m, d, keys_2 = fields(batch.column("sets_2")[pair].values)
                found = [np.empty(0, np.int64)]
                for i, j in _candidates(x, n, y, m, percent):
                    apart = c[i] != d[j]
                    found += [np.unique(keys[i[apart]]), np.unique(keys_2[j[apart]])]
                doubtful = np.unique(np.concatenate(found))
                if len(doubtful):
                    yield pa.RecordBatch.from_pydict({
                        "block": batch.column("block").slice(pair, 1),
                        "block_2": batch.column("block_2").slice(pair, 1),
                        "keys": pa.array([doubtful], pa.list_(pa.int64())),
                    })

    return run


def _links_of_blocks(percent: int) -> Callable[[Batches], Batches]:
    """Links between components that similar sets of two blocks connect; sets
    whose components are already connected are not compared again."""

    def fields(sets: pa.StructArray) -> tuple[list[np.ndarray], np.ndarray, list[int]]:
        shingles = [np.asarray(s.values).view(np.uint64) for s in sets.field("shingles")]
        return shingles, np.array([len(s) for s in shingles]), sets.field("component").to_pylist()

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for pair in range(len(batch)):
                x, n, c = fields(batch.column("sets")[pair].values)
                y, m, d = fields(batch.column("sets_2")[pair].values)
                parent = {component: component for component in (*c, *d)}

                def top(component: int) -> int:
                    while parent[component] != component:
                        parent[component] = component = parent[parent[component]]
                    return component

                links = []
                for rows, columns in _candidates(
                    [parity_sketch(s) for s in x], n, [parity_sketch(s) for s in y], m, percent
                ):
                    for i, j in zip(rows.tolist(), columns.tolist()):
                        a, b = top(c[i]), top(d[j])
                        if a != b:
                            shared = len(np.intersect1d(x[i], y[j], assume_unique=True))
                            if shared * (100 + percent) >= (n[i] + m[j]) * percent:
                                parent[a] = b
                                links.append((c[i], d[j]))
                if links:
                    a, b = zip(*links)
                    yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _sketches(batches: Batches) -> Batches:
    for batch in batches:
        sketches = [parity_sketch(np.asarray(s.values).view(np.uint64)).tobytes() for s in batch.column("shingles")]
        yield pa.RecordBatch.from_pydict({"set_key": batch.column("set_key"), "sketch": pa.array(sketches, pa.binary())})


def _similar(x: Column, y: Column, percent: int) -> Column:
    """Whether two shingle arrays are similar enough; sizes are compared
    first."""
    shared = F.size(F.array_intersect(x, y))
    return F.when(
        F.least(F.size(x), F.size(y)) * 100 >= F.greatest(F.size(x), F.size(y)) * percent,
        shared * (100 + percent) >= (F.size(x) + F.size(y)) * percent,
    ).otherwise(False)


def _with_pivots(index: DataFrame, pivots: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each set `a` with the closest pivot `b` of its index entries, if one
    may be similar."""
    pairs = index.join(pivots, "token").select(
        F.col("set_key").alias("a"), "n", F.explode("pivots").alias("pivot")
    ).select("a", "n", F.col("pivot.set_key").alias("b"), F.col("pivot.n").alias("m")).filter(
        (F.col("a") != F.col("b")) & (F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
    ).distinct()
    left = sketches.select(F.col("set_key").alias("a"), F.col("sketch").alias("x"))
    right = sketches.select(F.col("set_key").alias("b"), F.col("sketch").alias("y"))
    near = pairs.join(left, "a").join(right, "b").select("a", "b", "n", "m", "x", "y")
    near = near.mapInArrow(_near_pivots(percent), "a long, b long, apart long")
    return near.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").filter(_similar(F.col("x"), F.col("y"), percent)).select("a", "b")


def _pairs_of_blocks(pairs: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    blocks = members.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias("sets"))
    return pairs.join(blocks, "block").join(
        blocks.select(F.col("block").alias("block_2"), F.col("sets").alias("sets_2")), "block_2"
    ).select("block", "block_2", "sets", "sets_2")


def _between_components(
    index: DataFrame, pivots: DataFrame, near: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Links (a, b) between sets that share a token but lie in different
    components of `near`."""
    placed = index.join(near, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("c"), F.max("component").alias("d")).filter("c != d")
    entries = cut_lineage(placed.join(mixed.select("token"), "token").join(
        pivots.select("token", F.col("pivots")[0]["set_key"].alias("pivot")), "token"
    ))
    # Sets that are much alike mostly share their foremost pivot, and so a block.
    members = entries.groupBy("set_key", "component").agg(
        F.min_by("pivot", F.xxhash64("pivot", F.lit(0))).alias("pivot"), F.first("n").alias("n")
    )
    volume = members.groupBy("pivot").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    members = cut_lineage(members.join(volume, "pivot").select(
        "set_key", "component", "n", F.xxhash64("pivot", F.pmod(F.xxhash64("set_key"), "parts")).alias("block")
    ))
    meeting = entries.select("token", "set_key", "component").join(members.select("set_key", "block"), "set_key")
    meeting = meeting.groupBy("token", "block").agg(F.min("component").alias("c"), F.max("component").alias("d"))
    other = meeting.select("token", F.col("block").alias("block_2"), F.col("c").alias("c_2"), F.col("d").alias("d_2"))
    pairs = meeting.join(other, "token").filter(
        "block <= block_2 AND NOT (c = d AND c_2 = d_2 AND c = c_2)"
    ).select("block", "block_2").distinct()

    compared = _pairs_of_blocks(pairs, members.join(sketches, "set_key"), "set_key", "component", "n", "sketch")
    doubtful = cut_lineage(compared.mapInArrow(_doubtful(percent), "block long, block_2 long, keys array<long>"))
    wanted = doubtful.select(F.explode("keys").alias("set_key")).distinct()
    compared = _pairs_of_blocks(
        doubtful.select("block", "block_2"), members.join(sets.join(wanted, "set_key", "left_semi"), "set_key"),
        "component", "shingles",
    )
    return compared.mapInArrow(_links_of_blocks(percent), "a long, b long")


def linked_sets(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_key, component) of every set with a similar one, component being the
    smallest set_key reachable through similar sets.

    `index` has a row (token, set_key, n) for each token of a set of n shingles,
    `sets` a row (set_key, shingles) for each set; both are written tables.
    """
    sketches, sketch_folder = write_intermediate(sets.mapInArrow(_sketches, "set_key long, sketch binary"))
    # The smallest under a few shuffled orders: tokens of one group of copies
    # mostly choose the same members.
    member = F.struct("set_key", "n")
    pivots, pivot_folder = write_intermediate(index.groupBy("token").agg(F.array_distinct(
        F.array(*[F.min_by(member, F.xxhash64("set_key", F.lit(i))) for i in range(PIVOTS)])
    ).alias("pivots")))
    pairs, pair_folder = write_intermediate(_with_pivots(index, pivots, sketches, percent))
    links = cut_lineage(_verified(pairs, sets, percent))
    near = connected_components(links).withColumnRenamed("node", "set_key")
    more = cut_lineage(_between_components(index, pivots, near, sketches, sets, percent))
    drop_intermediate(sketch_folder, pivot_folder, pair_folder)
    return connected_components(links.unionByName(more)).withColumnRenamed("node", "set_key")

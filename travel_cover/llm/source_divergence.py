"""How far the vocabularies of a corpus's sources lie apart.

Within each language every source is compared with every other one, and with
the language as a whole, by smoothed shares of its terms in parts per billion.
All arithmetic is on whole numbers, so a result does not depend on the order of
additions.

1. Tasks count terms and the documents that hold them, per language and source;
   only these counts are shuffled.
2. Terms are numbered. A source keeps a sorted array of term numbers and shares
   for each block of numbers, so an array has a fixed length at most.
3. Two sources meet in a task per pair and block. The shorter array is searched
   in the longer one; terms of both, of either one and of neither each add
   their part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.functions.ranking import global_position
from travel_cover.session import cut_lineage

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
#: Occurrences added to every term's count.
SMOOTHING = 2
#: Term numbers in a block.
BLOCK = 1 << 16
#: Different terms a task counts before it hands them on.
HELD_TERMS = 300_000

#: Letters a-z and everything beyond ASCII belong to terms; A-Z are lower-cased.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_PAIR = ["lang", "source", "other"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, docs), in parts; a row without a term stands
    for each group met."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, holders) in found.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(counts) + 1), pa.string()),
                "source": pa.array([source] * (len(counts) + 1), pa.string()),
                "term": pa.array([None, *counts], pa.binary()).cast(pa.string()),
                "count": pa.array([0, *counts.values()], pa.int64()),
                "docs": pa.array([0, *(holders[term] for term in counts)], pa.int64()),
            })
        found.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        held = sum(len(counts) for counts, _ in found.values())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            if (lang, source) not in found:
                found[lang, source] = Counter(), Counter()
            counts, holders = found[lang, source]
            terms = text.as_py().translate(_TERM_BYTES).split()
            before = len(counts)
            counts.update(terms)
            holders.update(set(terms))
            held += len(counts) - before
            if held > HELD_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def _share(count: str, total: str = "total") -> Column:
    """A term's smoothed share of `total`; `terms` is its language's number of
    terms. Decimals hold the product for any count."""
    return F.expr(
        f"1 + cast({count} + {SMOOTHING} AS decimal(20, 0)) * {UNIT} div cast({total} + {SMOOTHING} * terms AS decimal(20, 0))"
    )


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(left: pa.Table, right: pa.Table) -> pa.Table:
    """What the terms of one block that either source has add to their
    distance, and how many these are."""
    some = left if len(left) else right
    key = {name: some.column(name)[:1] for name in _PAIR}
    absent, absent_other = some.column("absent")[0].as_py(), some.column("absent_other")[0].as_py()

    def side(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.asarray(table.column(name)[0].values) for name in ("ids", "shares"))

    (a, p), (b, q) = side(left), side(right)
    if len(a) > len(b):
        (a, p), (b, q), absent, absent_other = (b, q), (a, p), absent_other, absent
    place = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    common = b[place] == a
    alone = np.ones(len(b), bool)
    alone[place[common]] = False
    value = (
        _apart(p[common], q[place[common]]).sum()
        + _apart(p[~common], absent_other).sum() + _apart(absent, q[alone]).sum()
    )
    return pa.table(key | {
        "value": pa.array([int(value)], pa.int64()), "held": pa.array([len(a) + int(alone.sum())], pa.int64()),
    })


def _between_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways."""
    blocks = shares.withColumn("block", F.floor(F.col("id") / BLOCK)).groupBy("lang", "source", "block").agg(
        F.sort_array(F.collect_list(F.struct("id", "share"))).alias("terms")
    ).select("lang", "source", "block", F.col("terms.id").alias("ids"), F.col("terms.share").alias("shares"))
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("absent_other"))
    pairs = cut_lineage(groups.join(other, "lang").filter("source < other"))
    met = [*_PAIR, "absent", "absent_other", "block", "ids", "shares"]
    left = pairs.join(blocks, ["lang", "source"]).select(met)
    right = pairs.join(blocks.withColumnRenamed("source", "other"), ["lang", "other"])
    right = right.select(*[F.col(name).alias(name) for name in met])  # apart from the columns of `left`
    compared = left.groupBy(*_PAIR, "block").cogroup(right.groupBy(*_PAIR, "block")).applyInArrow(
        _compare, "lang string, source string, other string, value long, held long"
    ).groupBy(_PAIR).agg(F.sum("value").alias("value"), F.sum("held").alias("held"))
    p, q = F.col("absent"), F.col("absent_other")
    neither = F.expr("(absent - absent_other) * (absent - absent_other) div (absent + absent_other)")
    rest = F.when(F.col("terms") > 0, (F.col("terms") - F.coalesce("held", F.lit(0))) * neither).otherwise(0)
    apart = pairs.join(compared, _PAIR, "left").select(*_PAIR, (F.coalesce("value", F.lit(0)) + rest).alias("value"))
    return apart.select(
        "lang", F.explode(F.array(
            F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))
        )).alias("way"), "value",
    ).select("lang", "way.source", "way.item", "value")


def source_divergence(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    A term is a run of letters a-z and characters beyond ASCII, A-Z lower-cased;
    those in at least `least_documents` documents of the language count. With p
    and q the smoothed shares of a term in parts per billion, its divergence is
    (p - q)^2 / (p + q), rounded down.

    Part "pair" has a row for every other source of the language, with the sum
    over all terms. Part "term" names the `top_terms` terms that the source uses
    more than its language does, by divergence from it. Ranks start at 1 for
    the largest value, ties by item. Null texts, languages and sources count as
    empty ones, and a source without any term still has its pairs. Repeated
    rows count each time; other columns are ignored.
    """
    empty = F.lit("")
    counted = docs.select(*[F.coalesce(F.col(c).cast("string"), empty).alias(c) for c in ("lang", "source", "text")])
    counts = cut_lineage(
        counted.mapInArrow(_count, "lang string, source string, term string, count long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    )
    terms = counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")
    ).filter(F.col("docs") >= least_documents).drop("docs")
    terms = cut_lineage(global_position(terms, ["lang", "term"], "id"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    kept = counts.join(terms, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.filter("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = cut_lineage(groups.withColumn("absent", F.when(F.col("terms") > 0, _share("0")).otherwise(1)))
    shares = cut_lineage(
        kept.join(groups, ["lang", "source"]).withColumn("share", _share("count"))
        .withColumn("lang_share", _share("lang_count", "lang_total"))
        .select("lang", "source", "term", "id", "share", "lang_share")
    )
    above = shares.filter("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value"),
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    above = above.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    pairs = _between_sources(shares.select("lang", "source", "id", "share"), groups)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(above)

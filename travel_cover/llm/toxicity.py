"""Toxicity scores from a weighted grammar of clauses.

Words are tagged as insults, threats, targets, negations or verbs of reported
speech. A clause then passes through a cascade of rewriting steps, each a
finite-state transducer over these tags: negated and reported insults are
marked as such, then those aimed at someone, then threats. What is left names
the kinds of statement the clause makes; each kind has a weight, and a document
scores as if every statement were independent evidence.

Insults are learned from labelled documents as word beginnings, so inflected
and compound forms match. Weights are the share of toxic documents among those
with a statement of the kind.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.llm.shingles import mix, shingle_sets
from travel_cover.session import cut_lineage

#: Labelled documents that a grammar is fitted on, at most.
SAMPLE_ROWS = 16_000
#: Smallest shingle hashes compared to find near copies among them.
SKETCHES = 3
LONGEST_BEGINNING, SHORTEST_BEGINNING = 8, 3

#: Words of the grammar in English, German, French and Spanish.
THREATS = "kill murder strangle umbringen töten erwürgen tuer étrangler matar estrangular".split()
TARGETS = "you your yourself they them du dich dir euch ihr tu toi te vous ils tú ti usted ustedes ellos".split()
NEGATIONS = "not never isn't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote called quoted sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó".split()

#: The cascade: what each step turns into a statement. I insult, T threat,
#: Y target, N negation, R report, o any other word.
STEPS = [
    (re.compile(r"N(o{0,2})I"), r"\1n"),  # a denied insult
    (re.compile(r"(R[oY]*)I"), r"\1r"),  # an insult someone else uttered
    (re.compile(r"Yo{0,3}I|Io{0,2}Y"), "a"),  # an insult aimed at someone
    (re.compile(r"To{0,3}Y"), "t"),  # a threat against someone
    (re.compile(r"I"), "i"),  # any other insult
]
#: Weights before any document is seen, each worth PRIOR_DOCUMENTS of them.
PRIOR = {"a": 0.9, "t": 0.9, "i": 0.8, "r": 0.4, "n": 0.3}
PRIOR_DOCUMENTS = 2

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.,;:!?\n]")


@dataclass(frozen=True)
class Grammar:
    """Learned word beginnings of insults, the weight of each kind of
    statement, and the score of a document that makes none."""

    insults: tuple[str, ...]
    weights: dict[str, float]
    silent: float

    def tagger(self) -> dict[str, str]:
        return {word: tag for tag, words in zip("TYNR", (THREATS, TARGETS, NEGATIONS, REPORTS)) for word in words}

    def triggers(self) -> re.Pattern:
        """Finds the words that can make a clause a statement."""
        parts = [re.escape(x) + r"[^\W\d_]*" for x in self.insults] + [re.escape(x) + r"\b" for x in THREATS]
        return re.compile(r"\b(?:" + "|".join(parts) + ")")


def statements(text: str, grammar: Grammar, tags: dict[str, str], triggers: re.Pattern) -> Counter:
    """How often a text makes each kind of statement."""
    found: Counter = Counter()
    text, done = text.lower(), 0
    for hit in triggers.finditer(text):
        if hit.start() < done:
            continue
        low = done
        for mark in _CLAUSE_END.finditer(text, done, hit.start()):
            low = mark.end()
        mark = _CLAUSE_END.search(text, hit.end())
        done = mark.end() if mark else len(text)
        clause = "".join(
            "I" if word.startswith(grammar.insults) else tags.get(word, "o") for word in _WORD.findall(text, low, done)
        )
        for step, result in STEPS:
            clause = step.sub(result, clause)
        found.update(c for c in clause if c in PRIOR)
    return found


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 200):
            part = batch.slice(low, 200)
            toxic, clean = Counter(), Counter()
            for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                starts = {w[:n] for w in words for n in range(SHORTEST_BEGINNING, min(len(w), LONGEST_BEGINNING) + 1)}
                (toxic if label else clean).update(starts)
            names = list(toxic | clean)
            yield pa.RecordBatch.from_pydict({
                "start": pa.array(names, pa.string()),
                "toxic": pa.array([toxic[x] for x in names], pa.int64()),
                "clean": pa.array([clean[x] for x in names], pa.int64()),
            })


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest shingle hash under each of SKETCHES orders."""
    salts = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))
    for batch in batches:
        lows = [
            [int(mix(s ^ salt).min() >> np.uint64(1)) for salt in salts] if len(s) else [0] * SKETCHES
            for s in shingle_sets(batch.column("text"), 5)
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lows, pa.list_(pa.int64()))], [*batch.schema.names, "lows"])


def _without_copies(sample: DataFrame) -> DataFrame:
    """One document of each group of near copies, whose words would otherwise
    look like repeated evidence."""
    sample = sample.mapInArrow(_sketches, "doc_id long, text string, toxic int, lows array<long>")
    for i in range(SKETCHES):
        sample = sample.groupBy(F.col("lows")[i]).agg(
            F.min_by(F.struct("doc_id", "text", "toxic", "lows"), "doc_id").alias("row")
        ).select("row.*")
    return sample.select("text", "toxic")


def _evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Twice the log-likelihood ratio of a word beginning's toxic share
    against the overall share."""
    share = all_toxic / (all_toxic + all_clean)
    own = toxic / (toxic + clean)
    return 2 * (toxic * math.log(own / share) + (clean and clean * math.log((1 - own) / (1 - share))))


def _choose(counts: dict[str, tuple[int, int]], tested: int, all_toxic: int, all_clean: int) -> tuple[str, ...]:
    """The shortest beginnings that point to toxic documents beyond chance,
    each lengthened as far as one longer form makes up most of its use."""
    least = 2 * math.log(max(tested, 1)) + 2
    chosen: dict[str, None] = {}
    longer: dict[str, list[str]] = {}
    for x in counts:
        longer.setdefault(x[:-1], []).append(x)
    for x in sorted(counts, key=lambda x: (len(x), x)):
        toxic, clean = counts[x]
        if x.startswith(tuple(chosen)) or toxic < 19 * clean or _evidence(toxic, clean, all_toxic, all_clean) < least:
            continue
        while (most := max(longer.get(x, ()), key=lambda y: counts[y][0], default=None)) and counts[most][0] >= 0.9 * toxic:
            x = most
        chosen[x] = None
    return tuple(chosen)


def fit_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn a grammar from `labels` (doc_id, toxic) on the texts of `docs`,
    using `sample_rows` labelled documents at most, chosen by a hash of their
    id. Null labels and texts are left out; without toxic documents the
    grammar knows no insults."""
    sample = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").cast("long"), "toxic")
    sample = sample.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.filter("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    # A few hundred kilobytes at most, whatever the number of labels.
    sample = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", F.col("toxic").cast("int"))
    sample = cut_lineage(_without_copies(sample))
    totals = {row[0]: row[1] for row in sample.groupBy(F.col("toxic") != 0).count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic:
        return Grammar((), dict(PRIOR), 0.5 / (clean + 1))
    counts = sample.mapInArrow(_beginnings, "start string, toxic long, clean long").groupBy("start").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = cut_lineage(counts)
    telling = counts.filter("toxic > 1 AND toxic >= 19 * clean").collect()
    insults = _choose({x.start: (x.toxic, x.clean) for x in telling}, counts.count(), toxic, clean or 1)
    draft = Grammar(insults, dict(PRIOR), 0.0)

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags, triggers = draft.tagger(), draft.triggers()
        for batch in batches:
            made = ["".join(sorted(statements(x, draft, tags, triggers))) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"kinds": pa.array(made, pa.string()), "toxic": batch.column("toxic")})

    seen = sample.mapInArrow(kinds, "kinds string, toxic int").groupBy("kinds").agg(
        F.sum((F.col("toxic") != 0).cast("long")).alias("toxic"), F.count(F.lit(1)).alias("n")
    ).collect()
    weights = {}
    for kind, prior in PRIOR.items():
        rows = [x for x in seen if kind in x.kinds]
        n = sum(x.n for x in rows)
        weights[kind] = min(0.999, (sum(x.toxic for x in rows) + prior * PRIOR_DOCUMENTS) / (n + PRIOR_DOCUMENTS))
    silent = next((x for x in seen if not x.kinds), None)
    return Grammar(insults, weights, min(0.4, (silent.toxic + 0.5) / (silent.n + 1)) if silent else 0.01)


def _score(text: str, grammar: Grammar, tags: dict[str, str], triggers: re.Pattern) -> float:
    clear = 1.0 - grammar.silent
    for kind, times in statements(text, grammar, tags, triggers).items():
        clear *= (1.0 - grammar.weights[kind]) ** times
    return 1.0 - clear


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs`: a score from 0 to 1
    over the whole text, and 1 where it reaches 0.5. Null and empty texts make
    no statement; repeated rows are answered once each; other columns are
    ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags, triggers = grammar.tagger(), grammar.triggers()
        for batch in batches:
            scores = [_score(text.as_py() or "", grammar, tags, triggers) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The rows of `docs` that score below 0.5, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags, triggers = grammar.tagger(), grammar.triggers()
        for batch in batches:
            yield batch.filter(pa.array([
                _score(text.as_py() or "", grammar, tags, triggers) < 0.5 for text in batch.column("text")
            ], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

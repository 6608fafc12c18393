"""Document quality from weak rules whose accuracies are estimated, not set.

Each rule votes good (1) or bad (0) on a text, or abstains (null). Nobody says
how reliable the rules are: expectation-maximisation over the votes of all
documents finds the accuracies that explain them best, and every document gets
the probability that it is good. Only the counts of vote patterns enter the
estimation, at most 3^7 rows whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_cover.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

RULES = ["symbols", "letters", "stops", "repeated_lines", "repeated_words", "variety", "word_length"]
ROUNDS, SETTLED = 50, 1e-5
#: Where the estimation starts: a rule seldom calls good text bad, and each
#: knows only one or two of the many kinds of bad text.
ON_GOOD, ON_BAD = 0.995, 0.2
#: How much that start keeps weighing, as a share of all documents. Without it
#: a kind of bad text that one rule alone sees could be explained either way.
START_WEIGHT = 0.1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, characters: str) -> Column:
    """How often any of a few characters occurs."""
    rest = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)
    return F.char_length(text) - F.char_length(rest)


def _covered(hashes: Column) -> Column:
    """Words lying in a window that occurs more than once, from the hashes of
    all windows in order."""

    def repeated(pairs: Column) -> Column:
        same = lambda i, j: pairs[i]["hash"] == pairs[j]["hash"]
        at = F.filter(
            F.sequence(F.lit(0), F.size(pairs) - 1),
            lambda i: F.when(i > 0, same(i, i - 1)).otherwise(False)
            | F.when(i < F.size(pairs) - 1, same(i, i + 1)).otherwise(False),
        )
        return F.sort_array(F.transform(at, lambda i: pairs[i]["at"]))

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.aggregate(
        _let(pairs, repeated), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["words"] + at + WINDOW - F.greatest(at, done["end"])).alias("words"), (at + WINDOW).alias("end")
        ),
        lambda done: done["words"],
    )


def _doubled(hashes: Column, span: int) -> Column:
    """Hashes of runs twice as long, from those of runs of `span` words."""
    return _let(hashes, lambda h: F.zip_with(
        F.slice(h, 1, F.size(h) - span), F.slice(h, span + 1, F.size(h) - span), lambda a, b: F.xxhash64(a, b)
    ))


def _repeated_words(words: Column) -> Column:
    windows = F.transform(words, lambda w: F.xxhash64(w))
    for span in (1, 2, 4):  # up to WINDOW
        windows = _doubled(windows, span)
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h)))
    )


def measures(text: Column) -> Column:
    """What the rules look at, as a struct, for a text of any length; null
    counts as empty. Words are runs of characters other than ASCII blanks."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    as_long = lambda c, name: c.cast("long").alias(name)
    return _let(words, lambda w: _let(lines, lambda li: F.struct(
        as_long(F.size(w), "n_words"),
        as_long(F.char_length(F.array_join(w, "")), "word_chars"),
        as_long(_count(text, SYMBOLS), "n_symbols"),
        as_long(F.size(li) - F.size(F.array_distinct(li)), "n_dup_lines"),
        as_long(_repeated_words(w), "n_repeat_words"),
        as_long(F.size(li), "n_lines"),
        as_long(F.size(F.array_distinct(w)), "n_distinct_words"),
        as_long(F.char_length(F.regexp_replace(text, "[^\\p{L}]+", "")), "n_letters"),
        as_long(_count(text, ".!?"), "n_stops"),
    )))


def votes(m: Column) -> dict[str, Column]:
    """The rules. Each gives a share that speaks for a good text up to one
    limit and for a bad one from another; between them it abstains."""

    def rule(share: Column, good: float, bad: float) -> Column:
        return F.when(m["n_words"] == 0, None).when(share <= good, 1).when(share >= bad, 0)

    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols": rule(m["n_symbols"] / words, 0.05, 0.3),
        "letters": rule(1 - m["n_letters"] / F.greatest(m["word_chars"], F.lit(1)), 0.08, 0.12),
        "stops": rule(m["n_stops"] / words, 0.34, 0.7),
        "repeated_lines": rule(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.1, 0.34),
        "repeated_words": rule(m["n_repeat_words"] / words, 0.05, 0.2),
        "variety": rule(1 - m["n_distinct_words"] / F.sqrt(words) / 10, 0.8, 0.93),
        "word_length": rule(F.abs(m["word_chars"] / words - 5.5), 2.5, 5),
    }


def _probability(vote: Callable[[str], Column], model: dict) -> Column:
    """Probability that a document with these votes is good."""
    score = F.lit(math.log(model["good"] / (1 - model["good"])))
    for name in RULES:
        on_good, on_bad = model[name]
        score = score + F.when(vote(name) == 1, math.log(on_good / (1 - on_bad))).when(
            vote(name) == 0, math.log((1 - on_good) / on_bad)
        ).otherwise(0.0)
    return 1 / (1 + F.exp(-score))


def fit_rules(described: DataFrame) -> dict:
    """Estimate the share of good documents ("good") and each rule's accuracy
    on good and on bad documents from the votes in `described`, which holds
    the documents that still need a verdict."""
    patterns = cut_lineage(described.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    model: dict = {"good": 0.8} | {name: (ON_GOOD, ON_BAD) for name in RULES}
    for _ in range(ROUNDS):
        good = F.col("n") * F.col("p")
        bad = F.col("n") * (1 - F.col("p"))
        sums = [F.sum(good).alias("good"), F.sum("n").alias("n")]
        for name in RULES:
            vote = F.col(name)
            sums += [
                F.sum(F.when(vote == 1, good)).alias(f"{name}_right_on_good"), F.sum(F.when(vote.isNotNull(), good)).alias(f"{name}_on_good"),
                F.sum(F.when(vote == 0, bad)).alias(f"{name}_right_on_bad"), F.sum(F.when(vote.isNotNull(), bad)).alias(f"{name}_on_bad"),
            ]
        seen = patterns.withColumn("p", _probability(F.col, model)).agg(*sums).first()
        if not seen["n"]:
            return model
        extra = START_WEIGHT * seen["n"]
        share = lambda name, on, start: ((seen[f"{name}_right_on_{on}"] or 0) + extra * start) / (
            (seen[f"{name}_on_{on}"] or 0) + extra
        )
        following = {"good": (seen["good"] + 8) / (seen["n"] + 10)} | {
            name: (share(name, "good", ON_GOOD), share(name, "bad", ON_BAD)) for name in RULES
        }
        moved = max(abs(a - b) for name in RULES for a, b in zip(following[name], model[name]))
        model = following
        if moved < SETTLED:
            break
    return model


def _base_failed(m: Callable[[str], Column]) -> Column:
    return (m("n_words") < LEAST_WORDS) | (100 * m("n_repeat_words") > MOST_REPEATED_PERCENT * m("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """A row per row of `docs`: doc_id, the counts n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words, base_failed (too few words, or
    too many inside repeated windows), quality (probability that the text is
    good) and kept.

    Null and empty texts have no words and fail; repeated rows are judged once
    each; other columns are ignored.
    """
    described = docs.select("doc_id", measures(F.col("text")).alias("m"))
    described = cut_lineage(described.select("doc_id", "m.*", *[v.alias(k) for k, v in votes(F.col("m")).items()]))
    failed = _base_failed(F.col)
    model = fit_rules(described.filter(~failed))
    return described.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        _probability(F.col, model).alias("quality"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, with all their columns.
    The measured texts are written once: measures inside a filter would be
    computed anew for every use."""
    measured = "measured"
    while measured in (c.lower() for c in docs.columns):
        measured += "_"
    judged = cut_lineage(docs.withColumn(measured, measures(F.col("text"))))
    rules = votes(F.col(measured))
    passed = judged.filter(~_base_failed(lambda name: F.col(measured)[name]))
    model = fit_rules(passed.select(*[v.alias(k) for k, v in rules.items()]))
    return passed.filter(_probability(lambda name: rules[name], model) >= 0.5).drop(measured)

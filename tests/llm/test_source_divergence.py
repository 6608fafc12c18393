"""Divergence of sources against brute force. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from travel_cover.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def brute(rows, least, top):
    docs = [(lang or "", source or "", TERM.findall((text or "").translate(UPPER))) for text, lang, source in rows]
    out = set()

    def ranked(lang, source, part, values, most):
        for rank, (value, item) in enumerate(sorted(((v, i) for i, v in values.items()), key=lambda x: (-x[0], x[1].encode()))[:most], 1):
            out.add((lang, source, part, item, value, rank))

    for lang in {d[0] for d in docs}:
        holders = Counter(t for name, _, terms in docs if name == lang for t in set(terms))
        kept = sorted(t for t, n in holders.items() if n >= least)

        def shares(source=None):
            counts = Counter(t for name, s, terms in docs if name == lang and source in (None, s) for t in terms)
            total = sum(counts[t] for t in kept)
            return counts, {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole, sources = shares()[1], {d[1] for d in docs if d[0] == lang}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source in sources:
            counts, own = shares(source)
            ranked(lang, source, "pair", {o: sum(apart(own[t], p) for t, p in shares(o)[1].items()) for o in sources - {source}}, None)
            ranked(lang, source, "term", {t: apart(own[t], whole[t]) for t in kept if counts[t] and own[t] > whole[t]}, top)
    return out


@pytest.mark.parametrize("held", [300_000, 20])
def test_equals_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    monkeypatch.setattr(source_divergence, "BLOCK", 7)
    rng = random.Random(2)
    words = ["ab", "Ab", "É", "é", "漢字", "x1y", "don't", "Z", "ß"] + [a + b for a in "klmn" for b in "opqr"]
    rows = []
    for lang in ("en", "de", None):
        for source in ("web", "books", None, "Zeitung", "ü"):
            own = rng.sample(words, 8)
            rows += [(" ".join(rng.choices(own, k=rng.randint(0, 30))), lang, source) for _ in range(6)]
    rows += [(None, "en", "silent"), ("12 34", "en", ""), ("rare", "fr", "one"), ("", "fr", "two"), (None, "it", None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string").repartition(5)
    got = [tuple(r) for r in source_divergence.source_divergence(table, 4, 3).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, 4, 3)


def test_empty_table(spark):
    table = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(table).count() == 0

"""Periodic runs against brute force. All texts are made up for the test."""

import random
import re

import pytest

from travel_cover.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_runs(words, least_words, least_periods):
    smallest = {}
    for period in range(1, len(words) // least_periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(least_words, least_periods * period):
                    smallest.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = rng.choices("abc"[: rng.randint(1, 3)] + "dé", k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 3)):
        block = rng.choices("abX", k=rng.randint(1, 9))
        at = rng.randint(0, len(words))
        words[at:at] = (block * rng.randint(2, 9))[: rng.randint(2, 60)]
    return words


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (4, 2), (1, 3)])
def test_runs_equal_brute_force(monkeypatch, least_words, least_periods):
    monkeypatch.setattr(periodic_runs, "TESTED", 50)
    rng = random.Random(3)
    texts = [random_words(rng) for _ in range(300)]
    found = periodic_runs.find_runs([[w.encode() for w in t] for t in texts], least_words, least_periods)
    for words, runs in zip(texts, found, strict=True):
        assert [tuple(r) for r in runs.tolist()] == brute_runs(words, least_words, least_periods), words


def test_table_of_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", 40)
    monkeypatch.setattr(periodic_runs, "ROWS", 7)
    rng = random.Random(5)
    texts = [" ".join(random_words(rng)) for _ in range(60)]
    texts += [None, "", " \n ", "one", "é\t" * 30, "No no " * 20, " ".join(map(str, range(70000))) + " x y z" * 30000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "a " * 24, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for (doc_id, text, _), row in zip(rows[:-3], got):
        words = WORD.findall(text or "")
        runs = brute_runs(words, 24, 3)
        assert (row.doc_id, row.n_words, [tuple(r) for r in row.runs]) == (doc_id, len(words), runs)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.strongest and tuple(row.strongest)) == best
        gone = {i for start, n, period in runs for i in range(start + period, start + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert tuple(got[-3].strongest) == (70000, 90000, 3)
    assert got[-1].collapsed == "a" and got[-1].doc_id is None
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0

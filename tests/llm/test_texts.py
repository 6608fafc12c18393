"""Operators on texts against brute force over small tables. All texts are
made up for the test."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from travel_cover.llm import byte_bpe, minhash, near_duplicates, packing, quality_rules, set_links, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"  # the last clashes with a result column
ODD = [None, "", " \n\t ", "one", "One two", "ÄÖ ß 漢字 🙂", "x" * 3000, "a\x0bb\x0cc\x1cd", "\n\n!!\n!!\n"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, first=1):
    return spark.createDataFrame([(first + i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return ["w" + "".join(rng.choices("abcdef", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in (10, 50, 90)]
    far = [base[:60] + prose(s, 60) for s in (2, 3)]
    copies = [base] * 3 + [list(map(str.upper, base))]
    passage = prose(9, 40)
    shared = [passage + prose(s, 14) for s in range(20, 70)]  # a passage common to many
    return [" ".join(w) for w in [base, *near, *far, *copies, *shared]] + ODD


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts, percent=75):
    sets, label = [shingle_set(t) for t in texts], list(range(1, len(texts) + 1))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return {i + 1: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("frequent", [32, 2])
def test_near_duplicate_groups(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)  # 2: most shingles are indexed in pairs
    monkeypatch.setattr(set_links, "PIVOTS", 1)
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 300)
    got = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts)


def test_near_duplicates_of_repeated_and_empty_tables(spark, texts):
    docs = table(spark, texts[:3])
    assert near_duplicates.near_duplicate_groups(docs.union(docs)).count() == 6
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(prose(s, 40)) for s in (1, 2, 3))
    rows = [(5, one), (5, one), (3, two), (4, two), (4, three), (2, one + " more"), (7, ""), (7, ""), (None, one), (None, one)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA).repartition(3)
    got = near_duplicates.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [(2, one + " more"), (3, two), (4, three), (7, ""), (7, ""), (None, one), (None, one)]
    )


def test_byte_bpe_round_trip(spark, texts, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECE_CHARS", 50)
    ranks = path("byte_bpe_multi_50k.tiktoken")
    encoding = byte_bpe.load_encoding(ranks)
    for text in texts:
        assert byte_bpe.encode(text or "", encoding).tolist() == encoding.encode_ordinary(text or "")
        assert "".join(byte_bpe.pieces(text or "", 7)) == (text or "")
    got = {r.doc_id: r for r in byte_bpe.round_trip_digests(table(spark, texts), ranks).collect()}
    for i, text in enumerate(texts, 1):
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_long_white_space_is_one_match(spark, monkeypatch):
    encoding = byte_bpe.load_encoding(path("byte_bpe_multi_50k.tiktoken"))
    texts = ["a" + blanks * 40 + tail for blanks in (" ", "\n ", "\u2003\t") for tail in ("", "b c", "!", "\x1c \x1c")]
    monkeypatch.setattr(byte_bpe, "LONG_BLANKS", 30)
    for text in [*texts, texts[1] + texts[5], " " * 50]:
        assert byte_bpe.encode(text, encoding).tolist() == encoding.encode_ordinary(text)
    monkeypatch.undo()
    ids = byte_bpe.encode("a" + " " * 3_000_000 + "b", encoding)
    assert b"".join(byte_bpe.decode(ids, encoding)) == b"a" + b" " * 3_000_000 + b"b"
    assert ids[-1] == encoding.encode_ordinary(" b")[0]


def test_texts_encoded_together_have_the_same_ids(monkeypatch):
    encoding = byte_bpe.load_encoding(path("byte_bpe_50k.tiktoken"))
    rng = random.Random(8)
    parts = ["a", "word", "é", "ж", "語", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "'s", "1", ".", "\U0001f600", "À"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)), " " * 50 + "b", ""]
    monkeypatch.setattr(byte_bpe, "LONG_BLANKS", 30)
    for size in (1, 300, 1 << 22):
        monkeypatch.setattr(byte_bpe, "SLICE_BYTES", size)
        got = byte_bpe.encode_all(pa.array(["cut off", *texts])[1:], encoding)
        assert [ids.tolist() for ids in got] == [encoding.encode_ordinary(text or "") for text in texts]
    assert list(byte_bpe.encode_all(pa.array([], pa.string()), encoding)) == []


def test_packing_encodes_a_repeated_word_once(monkeypatch):
    """Encoding takes most of the time of packing, and most words are common."""
    encoding, seen = byte_bpe.load_encoding(path("byte_bpe_50k.tiktoken")), []

    class Watched:
        n_vocab, decode_single_token_bytes = encoding.n_vocab, encoding.decode_single_token_bytes

        def encode_ordinary(self, text):
            seen.append(len(text))
            return encoding.encode_ordinary(text)

    texts = [" ".join(prose(i % 5, 200)) for i in range(300)]
    got = byte_bpe.encode_all(pa.array(texts), Watched())
    assert [ids.tolist() for ids in got] == [encoding.encode_ordinary(text) for text in texts]
    assert sum(seen) < sum(map(len, texts)) / 20


def test_clauses_are_read_whole():
    """Insults and reports of any distance in a clause without punctuation."""
    grammar = toxicity.Grammar(("grumbo",), dict(toxicity.PRIOR), 0.01)
    tags, triggers = grammar.tagger(), grammar.triggers()
    for words in (0, 3, 70, 78, 79, 80, 81, 90, 400):
        gap = " ".join(["word"] * words)
        found = lambda text: dict(toxicity.statements(text, grammar, tags, triggers))
        assert found(f"grumbo {gap} grumbolian") == {"i": 2}
        assert found(f"she said {gap} grumbo") == {"r": 1}
        assert found(f"she said. {gap} grumbo {gap}") == {"i": 1}


def test_good_texts_keep_all_columns(spark):
    docs = table(spark, [" ".join(prose(s, 60)) for s in range(30)]).withColumn("Measured", F.lit("mine")).withColumn("row", F.lit(1))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.Measured for r in kept.collect()} <= {"mine"}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_packing_keeps_every_token_once(spark, texts):
    reader = Tokenizer.from_file(path("byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    pieces = packing.pack_documents(table(spark, texts), path("byte_bpe_50k.tiktoken"), length=64)
    rows = pieces.collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends[r.sequence_id] == r.offset and r.length > 0
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64
    for i, text in enumerate(texts, 1):
        ids = np.array(reader.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]]
        assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) for r in mine)
        assert [x for r in mine for x in r.ids] == ids.tolist()
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in packing.piece_digests(pieces).collect()}
    assert digests == {(r.doc_id, r.start): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}
    assert packing.pack_documents(table(spark, texts).limit(0), path("byte_bpe_50k.tiktoken")).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(50):
        places = sorted(rng.sample(range(1, 40), 12)) + [40]
        penalties = [rng.randrange(6) for _ in places[:-1]] + [0]
        if max(b - a for a, b in zip([0, *places], places)) > 12:
            continue
        cost = dict(zip(places, penalties))
        total = lambda ends: sum(12 - (b - a) + cost[b] for a, b in zip([0, *ends], ends))
        options = [
            [*c, 40] for n in range(len(places)) for c in itertools.combinations(places[:-1], n)
            if all(b - a <= 12 for a, b in zip([0, *c], [*c, 40]))
        ]
        assert total(packing.best_cuts(places, penalties, 12)) == min(map(total, options))


def brute_measures(text):
    words, seen, repeated = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_measures_and_verdicts(spark, texts):
    loop = " ".join(["a b c d e f g h i j"] * 3 + prose(4, 50) + ["c d e f g h i j"])
    junk = [" ".join(w + "%%%" for w in prose(s, 60)) + "." for s in range(100, 115)]
    good = [". ".join(" ".join(["lovely", *prose(s + k, 12)]) for k in range(5)) + "." for s in range(200, 300)]
    every = [*texts, loop, *junk, *good, "dup\ndup\n dup\ndup"]
    docs = table(spark, every)
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(every, 1):
        r = got[i]
        want = brute_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)
    start = len(texts) + 2
    assert not any(got[i].kept for i in range(start, start + len(junk)))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_toxicity_learns_word_forms_and_clauses(spark):
    rng = random.Random(3)
    clean = [". ".join(" ".join(prose(s * 9 + k, 8)) for k in range(4)) for s in range(1, 400)]
    toxic = [t.replace(" ", f" you grumbo{rng.choice(['x', 'lian', 'ts'])} ", 1) for t in clean[:60]]
    docs = table(spark, clean[60:] + toxic)
    labels = spark.createDataFrame([(i + 1, int(i >= 339)) for i in range(399) if i % 5], "doc_id long, toxic int")
    grammar = toxicity.fit_grammar(docs, labels)
    assert any("grumbolian".startswith(x) for x in grammar.insults)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, grammar).collect()}
    assert [got[i + 1].predicted for i in range(399)] == [int(i >= 339) for i in range(399)]
    assert {r.doc_id for r in toxicity.drop_toxic(docs, grammar).collect()} == set(range(1, 340))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(table(spark, ODD), grammar).collect())
    assert toxicity.fit_grammar(docs, labels.limit(0)).insults == ()


def test_statements_tell_aimed_denied_and_reported_insults():
    grammar = toxicity.Grammar(("grumb",), dict(toxicity.PRIOR), 0.0)
    kinds = lambda text: dict(toxicity.statements(text, grammar, grammar.tagger(), grammar.triggers()))
    assert kinds("You are a grumbo. Fine") == {"a": 1}
    assert kinds("He is not a grumbo") == {"n": 1}
    assert kinds("she said he was grumbish, well") == {"r": 1}
    assert kinds("I will kill you! A grumb") == {"t": 1, "i": 1}
    assert kinds("nothing here") == {}


def test_shards_keep_their_limit(spark):
    docs = table(spark, ["y" * (i % 90) for i in range(2000)] + ["z" * 5000, None])
    docs = docs.union(spark.createDataFrame([(None, "q" * 40, None, None)] * 3, SCHEMA))
    rows = sharding.assign_shards(docs, shard_bytes=3000).collect()
    assert len(rows) == docs.count()
    size, ids, count = Counter(), {}, Counter()
    for r in rows:
        size[r.shard] += r.n_bytes
        count[r.shard] += 1
        ids.setdefault(r.shard, set()).add(r.doc_id)
    assert all(size[r.shard] == r.shard_bytes and count[r.shard] == r.shard_documents for r in rows)
    assert all(n <= 3000 or len(ids[s]) == 1 for s, n in size.items())
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    parents = Counter()
    for s, n in size.items():
        parents[s[:-1]] += n
    assert all(parents[s[:-1]] > 3000 or len(s) == 0 or any(t != s and t.startswith(s[:-1]) and len(t) > len(s) for t in names) for s in names)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_near_duplicates_of_half_similar_and_tiny_texts(spark):
    words = prose(4, 400)
    pieces = [words[i : i + 30] for i in range(0, 300, 10)]  # neighbours share two thirds of their words
    tiny = ["a b c d e", "a b c d e f", "a b c d e f g", "b c d e f", "x y", "x y z"]
    texts = [" ".join(p) for p in pieces] + tiny
    got = near_duplicates.near_duplicate_groups(table(spark, texts), similar_percent=50).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(texts, 50)


def test_min_max_duplicates(spark, texts, monkeypatch):
    monkeypatch.setattr(set_links, "PIVOTS", 1)
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(minhash, "PIECE", 50)
    long = prose(11, 300)
    steps = [long[: 300 - i] for i in range(0, 120, 6)]  # a chain of texts, each similar to the next ones only
    texts = [*texts, *(" ".join(s) for s in steps)]
    docs = table(spark, texts)
    got = minhash.min_max_duplicates(docs.unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))))
    got = [tuple(r) for r in got.collect()]
    want = brute_groups(texts, 85)
    assert {r[0]: r[1:3] for r in got if r[0] is not None} == want
    assert all(kept == (doc_id is None or doc_id == component) for doc_id, _, component, kept in got)
    assert len(got) == len(texts) + 2
    assert minhash.min_max_duplicates(docs.limit(0)).count() == 0

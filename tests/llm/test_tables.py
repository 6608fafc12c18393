"""Archives, vector search, address rules and token totals on small tables.
Addresses and pages are made up for the test."""

import base64
import hashlib
import io
import os
import zipfile

import numpy as np
import pytest

from travel_cover.llm import token_totals, url_rules, vector_search, web_archive

PAGES = [(3, "http://a.example/x y", "<p>ä</p>"), (1, "http://b.example", "<p>ä</p>"), (2, None, None), (7, "u", ""),
         (9, "http://c.example\n", "line\r\n\r\nbreaks"), (None, "v", "<p>ä</p>"), (9, "http://c.example\n", "line\r\n\r\nbreaks")]


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = sorted((tuple(r) for r in web_archive.archive_round_trip(pages).collect()), key=repr)

    def want(page_id, html, refers_to=None):
        data = (html or "").encode()
        return page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if refers_to else "response", refers_to

    assert got == sorted([
        want(3, "<p>ä</p>", 1), want(1, "<p>ä</p>"), want(2, None), want(7, "", 2), want(9, PAGES[4][2]), want(9, PAGES[4][2]),
        want(None, "<p>ä</p>"),
    ], key=repr)
    assert web_archive.archive_round_trip(pages.limit(0)).count() == 0


def test_pages_are_restored_from_archives(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = f"file://{tmp_path}"
    packages = spark.createDataFrame(web_archive.write_archives(pages, folder).collect())
    records = web_archive.read_archives(packages, folder)
    assert {(r.page_id, r.payload) for r in records.collect() if r.record_type == "revisit"} == {(3, None), (7, None)}
    encoded = {"http://a.example/x y": "http://a.example/x%20y", "http://c.example\n": "http://c.example%0A"}
    want = [(page_id, encoded.get(url, url), html or "") for page_id, url, html in PAGES]
    assert sorted(map(tuple, web_archive.restore_pages(records).collect()), key=repr) == sorted(want, key=repr)


def test_directory_of_large_packages(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.comment = b"a comment"
        for name in ("first", "second"):
            with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(name.encode() * 9)
    members = web_archive.read_directory(data)
    start = web_archive.content_offset(data, members["second"])
    assert web_archive.read_range(data, start, members["second"].size) == b"second" * 9
    with pytest.raises(ValueError):
        web_archive.read_directory(io.BytesIO(b"no package"))


def test_nearest_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.standard_normal((300, 24)), 3)
    vectors[50:90] = vectors[0]  # many ties
    odd = [(900, None), (901, [0.0] * 24), (902, [None] * 24), (903, [float("nan")] * 24), (904, [1.0, 2.0]), (None, [1.0] * 24), (905, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_neighbours(table).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 300, 20))
    for q, rows in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        assert [(n, i) for n, i, _ in sorted(rows)] == list(enumerate(best, 1))
        assert np.allclose([s for _, _, s in sorted(rows)], scores[best], rtol=0, atol=1e-12)
    assert vector_search.nearest_neighbours(table.limit(0)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    vectors = np.random.default_rng(2).standard_normal((60, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    other = spark.createDataFrame([(7, [1e9] * 8), (7, [float("nan")] * 8)], table.schema)  # the smaller vector of an id counts
    once = sorted(map(tuple, vector_search.nearest_neighbours(table).collect()))
    assert len(once) == 3 * 20
    assert sorted(map(tuple, vector_search.nearest_neighbours(table.union(table).union(other)).collect())) == once


def test_listed_and_mined_address_rules(spark):
    listed = {
        "http://x.example.net/en/1": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "https://EXAMPLE.net/de?x=/en/": ("example.net", "/de", "net/", "block"),
        "http://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://b.org/fr/2#top": ("b.org", "/fr/2", "org/fr/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://net": ("net", "", None, "block"),  # no path, but its host mostly goes with blocked ones
    }
    mined = [f"http://cheap.shop{i}.net/buy/{i}" for i in range(30)] + ["http://cheap.example.biz/buy/1"]
    urls = [*listed, *mined]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages).collect()}
    assert [got[i] for i in range(len(listed))] == list(listed.values())
    assert got[len(urls) - 1] == ("cheap.example.biz", "/buy/1", None, "block")
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_token_totals_follow_changes_once(spark, tmp_path):
    store = token_totals.TokenTotals(spark, str(tmp_path / "store"))
    rows = lambda *r: spark.createDataFrame(list(r), token_totals.CHANGE)
    read = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in store.totals().collect()}
    assert read() == {}
    first = rows((1, "a", "en", "t1", 10), (2, "a", "en", "t1", 5), (3, None, "de", "t1", 7), (1, "a", "en", "t2", 12), (None, "a", "en", "t1", 99))
    assert store.commit("one", first)
    assert read() == {("a", "en", "t1"): (2, 15), (None, "de", "t1"): (1, 7), ("a", "en", "t2"): (1, 12)}
    second = rows((1, "b", "en", "t1", 11), (2, "a", "en", "t1", None), (3, None, "de", "t1", 8), (4, "a", "en", "t1", None))
    assert store.commit("two", second) and not store.commit("two", second) and not store.commit("one", first)
    assert read() == {("b", "en", "t1"): (1, 11), (None, "de", "t1"): (1, 8), ("a", "en", "t2"): (1, 12)}


def test_interrupted_commit_of_token_totals(spark, tmp_path):
    """A commit that broke off while it wrote its last file is made up for by the next try."""
    store = token_totals.TokenTotals(spark, str(tmp_path / "store"))
    changes = spark.createDataFrame([(1, "a", "en", "t1", 10)], token_totals.CHANGE)
    (tmp_path / "store/commits/broken/_temporary/0").mkdir(parents=True)
    assert store.commit("one", changes) and not store.commit("one", changes)
    assert [tuple(r) for r in store.totals().collect()] == [("a", "en", "t1", 1, 10)]


def test_token_counts(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "hello hello", "a", "en"), (2, None, "a", "en")], "doc_id long, text string, source string, lang string")
    assert [r.n_tokens for r in token_totals.count_tokens(docs, ranks, "t").orderBy("doc_id").collect()][1] == 0

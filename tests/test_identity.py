"""Identity clusters equal a brute-force union-find over the same links."""

import datetime as dt
import os
import re
import unicodedata
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from travel_cover import jobs


def _fold(name: str) -> str:
    name = re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).strip())
    name = name.replace("Đ", "D").replace("đ", "d")
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).casefold()


def _brute_clusters(customers):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in customers.itertuples():
        cid = int(r.customer_id)
        digits = re.sub(r"[^0-9]", "", r.phone or "")
        keys = []
        if digits:
            keys.append(("phone", digits))
        if r.email is not None and r.email.strip():
            keys.append(("email", r.email.strip().lower()))
        if r.full_name is not None and r.date_of_birth is not None:
            keys.append(("person", _fold(r.full_name), r.date_of_birth, digits))
        for k in keys:
            groups.setdefault(k, []).append(cid)
    linked = set()
    for members in groups.values():
        if len(members) > 1:
            for m in members[1:]:
                union(members[0], m)
            linked.update(members)
    clusters = {}
    for m in linked:
        clusters.setdefault(find(m), []).append(m)
    return {m: (min(ms), len(ms)) for ms in clusters.values() for m in ms}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    path = os.path.join(data_root(), folder)
    customers = pq.read_table(os.path.join(path, "customers.parquet")).to_pandas()
    want = _brute_clusters(customers)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, path).collect()}
    assert got == want


def test_long_chains_are_one_component(spark):
    from travel_cover.functions.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}

"""The set-based lifecycle operators give the same decisions as applying the
requests one at a time (tests/serial_model.py), on the regular and the odd
data sets."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.serial_model import run_serial
from travel_cover.model import TABLE_ORDER
from travel_cover.operators import lifecycle as L
from travel_cover.operators.requests import usable_requests
from travel_cover.plans.lifecycle_run import run_lifecycle
from travel_cover.sources.tables import load_portfolio, read_commands

FOLDERS = ["sf0.001", "odd"]


def _tables(path):
    return {t: pq.read_table(os.path.join(path, f"{t}.parquet")).to_pandas() for t in TABLE_ORDER}


def _usable(spark, path, kind=None):
    return usable_requests(read_commands(spark, path), kind)


def _expected(spark, path, kind=None):
    rows = _usable(spark, path, kind).toPandas()
    return run_serial(_tables(path), rows)


def _compare(got: dict, want: dict):
    assert set(got) == set(want)
    diff = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not diff, list(diff.items())[:10]


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_lifecycle_equals_one_at_a_time(spark, folder):
    path = os.path.join(data_root(), folder)
    run = run_lifecycle(load_portfolio(spark, path), read_commands(spark, path))
    got_rows = run.outcomes.toPandas()
    want = _expected(spark, path)
    got = {
        int(r.seq): (r.outcome, r.reason, None if pd.isna(r.new_id) else int(r.new_id))
        for r in got_rows.itertuples()
        if int(r.seq) in want
    }
    _compare(got, want)
    assert got_rows.seq.is_unique


def _by_seq(df, id_col, outcome_col="outcome"):
    out = {}
    for r in df.toPandas().itertuples():
        new_id = getattr(r, id_col) if id_col else None
        outcome = getattr(r, outcome_col)
        if outcome_col == "admitted":
            outcome = "accepted" if outcome else "rejected"
        out[int(r.seq)] = (outcome, r.reason, None if new_id is None or pd.isna(new_id) else int(new_id))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_single_kind_operators_equal_one_at_a_time(spark, folder):
    path = os.path.join(data_root(), folder)
    p = load_portfolio(spark, path)
    cases = [
        ("enroll", lambda r: _by_seq(L.enroll_customers(p, r).result, "customer_id")),
        ("trip", lambda r: _by_seq(L.register_trips(p, r).result, "trip_id")),
        ("contract", lambda r: _by_seq(L.issue_contracts(p, r).result, "contract_id")),
        ("assess", lambda r: _by_seq(L.assess_claims(p, r).result, "assessment_id")),
        ("booking", lambda r: _by_seq(L.book_trips(p, r)[0].result, "contract_id")),
    ]
    for kind, run in cases:
        got = run(_usable(spark, path, kind))
        _compare(got, _expected(spark, path, kind))
    claims = _usable(spark, path, "claim")
    admitted = L.admit_claims(p, claims)
    got = {k: (v[0], v[1], None) for k, v in _by_seq(admitted, None, "admitted").items()}
    want = {k: (v[0], v[1], None) for k, v in _expected(spark, path, "claim").items()}
    _compare(got, want)

"""Jobs that correct or restore the stored portfolio. People and requests on the
small portfolio are made up for the test."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from tests.conftest import counted, data_root
from tests.test_seed import TODAY, _commands, seed
from travel_cover.model import FIRST_COLUMN, SCHEMAS, Context
from travel_cover.operators import history
from travel_cover.operators.versions import count_changes
from travel_cover.plans import corrections, request_jobs
from travel_cover.sources.tables import load_portfolio, read_commands

d = dt.date


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_changes_of_a_table(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, "c"), (4, "d", "d"), (4, "e", "e")], "id long, x string, y string")
    after = spark.createDataFrame([(1, "a", None), (3, "c", None), (4, "e", "e"), (9, "z", "z")], before.schema)
    assert count_changes(before, after, "id").first() == (5, 2, 1, 1, 4, 9)
    assert count_changes(before.limit(0), before.limit(0), "id").first() == (0, 0, 0, 0, 0, None)


def test_merged_customers_keep_their_contracts(spark, tmp_path):
    p = seed(spark)
    twice = spark.createDataFrame([
        (15, " NGO DINH  SON", d(1971, 5, 9), "911", "09-11", None, None), (16, "Ngô Đình Sơn", d(1971, 5, 8), "912", "0911", None, None),
    ], SCHEMAS["customers"])
    more = spark.createDataFrame([(205, 15, 105, 1, d(2026, 4, 10), None, "active")], SCHEMAS["contracts"])
    p = p.replace(customers=p.customers.union(twice), contracts=p.contracts.union(more))
    got = corrections.merge_duplicate_customers(p, f"{tmp_path}/merged")
    assert _rows(got) == Counter([(11, 11, 2, 2), (15, 11, 2, 1)])
    after = request_jobs.stored_portfolio(p, f"{tmp_path}/merged")
    assert sorted(r.customer_id for r in after.customers.collect()) == [11, 12, 13, 14, 16]
    assert {r.contract_id: r.customer_id for r in after.contracts.collect()} == {201: 11, 202: 12, 203: 11, 204: 13, 205: 11}
    assert corrections.merge_duplicate_customers(after, f"{tmp_path}/again").count() == 0


def test_replay_counts_equal_a_comparison_row_by_row(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.001")
    p = load_portfolio(spark, path)
    got = {r.table_name: tuple(r)[1:] for r in corrections.replay_requests(p, read_commands(spark, path), str(tmp_path)).collect()}
    stored = load_portfolio(spark, str(tmp_path))
    highest = {r.table_name: r.highest_id for r in stored.highest_ids.collect()}
    assert set(got) == set(corrections.CHANGING_TABLES)
    for name, counts in got.items():
        old, new = ({r[0]: tuple(r) for r in q.table(name).collect()} for q in (p, stored))
        top = max([*old, *new])
        assert FIRST_COLUMN[name] == p.table(name).columns[0]
        assert counts == (
            len(old), len(old.keys() - new.keys()), len(new.keys() - old.keys()),
            sum(old[i] != new[i] for i in old.keys() & new.keys()), len(new), top,
        ), name
        assert highest[name] == top
    assert got["customers"][1] and got["contracts"][1] and got["claims"][2]


def test_a_replayed_customer_gets_a_new_id(spark, tmp_path):
    requests = [
        {"kind": "enroll", "full_name": "Ana Petrova", "date_of_birth": "1988-08-08", "national_id": " 122", "phone": "0912"},
        {"kind": "contract", "customer_id": 14, "trip_id": 105, "plan_id": 1},
    ]
    got = corrections.replay_requests(seed(spark), _commands(spark, requests), str(tmp_path), Context(as_of=TODAY))
    assert {r.table_name: tuple(r)[1:] for r in got.collect()} == {
        "customers": (4, 1, 1, 0, 4, 15), "trips": (5, 0, 0, 0, 5, 105), "contracts": (4, 1, 1, 0, 4, 205),
        "claims": (4, 2, 0, 0, 2, 304), "assessments": (3, 2, 0, 0, 1, 403), "payouts": (2, 1, 0, 0, 1, 502),
        "audit_log": (0, 0, 0, 0, 0, None),
    }


def _log(*changes):
    return [(i, "Contracts", "UPDATE", 204, "x", dt.datetime(2026, 4, day, 12), old, new, None) for i, day, old, new in changes]


def test_status_at_any_day(spark, tmp_path):
    """Contract 204 closes on the 14th, reopens on the 20th; one stamp is out of order."""
    p = seed(spark, _log((1, 14, "active", "expired"), (2, 20, "expired", "cancelled"), (3, 18, "cancelled", "active")))
    claims = [(310 + day, 204, 1, d(2026, 4, day), None, "pending") for day in range(9, 30)]
    p = p.replace(claims=p.claims.union(spark.createDataFrame(claims, SCHEMAS["claims"])))
    late = {r.claim_id - 310: r.contract_status for r in history.claims_on_closed_contracts(p).collect() if r.claim_id > 310}
    assert late == {day: "expired" for day in range(15, 21)}  # filed the day after it closed, until it reopened
    for day, status in ((13, "active"), (14, "expired"), (19, "expired"), (20, "active")):
        got = corrections.restore_past_portfolio(p, d(2026, 4, day), f"{tmp_path}/{day}")
        assert {r.status for r in got.filter("table_name = 'Contracts' AND record_id = 204").collect()} == {status}
        then = load_portfolio(spark, f"{tmp_path}/{day}")
        assert then.claims.filter("contract_id = 204").count() == day - 8
        assert then.contracts.filter("contract_id = 204").first().contract_status == status
        assert then.payouts.count() == 2 and then.trips.count() == 5


def test_a_second_catch_up_changes_nothing(spark, tmp_path):
    p = load_portfolio(spark, os.path.join(data_root(), "sf0.001"))
    found = corrections.catch_up_portfolio(p, f"{tmp_path}/first")
    after = request_jobs.stored_portfolio(p, f"{tmp_path}/first")
    counts = {r.table_name: r["count"] for r in found.groupBy("table_name").count().collect()}
    assert set(counts) == {"trips", "contracts", "claims", "payouts"}
    assert after.audit_log.count() == p.audit_log.count() + counts["contracts"] + counts["claims"] + counts["payouts"]
    assert after.payouts.count() == p.payouts.count() + counts["payouts"] and after.claims.count() == p.claims.count()
    assert corrections.catch_up_portfolio(after, f"{tmp_path}/second").count() == 0


def test_catch_up_settles_and_closes(spark, tmp_path):
    p = seed(spark)
    claims = [(310 + i, 204, 1, d(2026, 4, 20), None, status) for i, status in enumerate(["pending", "under_review", "pending", "approved", "approved"])]
    assessed = [
        (410, 310, d(2026, 4, 21), None, "approved", 70), (411, 310, d(2026, 4, 22), None, "rejected", 0),
        (412, 311, d(2026, 4, 21), None, "rejected", 5), (413, 312, d(2026, 4, 21), None, "approved", 0),
        (414, 313, d(2026, 4, 21), None, "approved", 90), (415, 314, d(2026, 4, 21), None, "rejected", 90),
    ]
    p = p.replace(
        claims=p.claims.union(spark.createDataFrame(claims, SCHEMAS["claims"])),
        assessments=p.assessments.union(spark.createDataFrame([(*row[:5], Decimal(row[5])) for row in assessed], SCHEMAS["assessments"])),
    )
    got = corrections.catch_up_portfolio(p, str(tmp_path), Context(as_of=d(2026, 6, 30)))
    assert _rows(got.filter("table_name IN ('claims', 'payouts')")) == Counter([
        ("claims", 310, "pending", "approved", None), ("claims", 311, "under_review", "rejected", None),
        ("payouts", 503, None, "created", Decimal("70.00")), ("payouts", 504, None, "created", Decimal("90.00")),
    ])
    assert {r.record_id for r in got.filter("table_name = 'contracts' AND new_status = 'expired'").collect()} == {203, 204}


def test_replay_reads_the_requests_once(spark, tmp_path):
    path = os.path.join(data_root(), "sf0.001")
    commands, passed = counted(read_commands(spark, path))
    corrections.replay_requests(load_portfolio(spark, path), commands, str(tmp_path))
    assert passed.value == read_commands(spark, path).count()

"""Results on a small portfolio with figures worked out by hand, and two
walk-throughs of the lifecycle. People, phones and ids are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from travel_cover.model import COMMAND_SCHEMA, SCHEMAS, Context, Portfolio
from travel_cover.operators import analytics, catalog, pricing, reports
from travel_cover.plans.lifecycle_run import run_lifecycle

TODAY = dt.date(2026, 5, 1)
d = dt.date


def seed(spark, audit=()):
    rows = {
        "regions": [(10, "Coast", D("1.00"), None), (20, "Mountains", D("1.25"), None), (30, "Islands", D("2.00"), None)],
        "plans": [(1, "Day", None, D("100"), 1, True), (2, "Family", None, D("250"), 2, True), (3, "Old", None, D("80"), 5, False)],
        "claim_types": [(1, "Theft", None, D("50"), D("1000")), (2, "Illness", None, D("100"), D("5000")),
                        (3, "Weather", None, D("75"), D("800"))],
        "customers": [(11, "Ngô Đình Sơn", d(1971, 5, 9), "111", "0911", None, None),
                      (12, "Ana Petrova", d(1988, 8, 8), "122", "0912", None, None),
                      (13, "José Núñez", d(1999, 1, 31), "133", "0913", None, None),
                      (14, "Μαρία Παππά", d(1964, 10, 2), "144", "0914", None, None)],
        "trips": [
            (101, "Beach house", 10, d(2025, 11, 3), d(2025, 11, 8), 4, "completed"),
            (102, "Ski hut", 20, d(2026, 2, 10), d(2026, 2, 20), 2, "completed"),
            (103, "Dive boat", 30, d(2026, 4, 29), d(2026, 5, 6), 1, "ongoing"),
            (104, "Ski hut", 20, d(2026, 5, 21), d(2026, 5, 25), 2, "upcoming"),
            (105, "Dive boat", 30, d(2026, 12, 1), d(2026, 12, 11), 3, "upcoming"),
        ],
        "contracts": [  # rate x travelers x days x region
            (201, 11, 101, 1, d(2025, 10, 1), D("2000"), "expired"), (202, 12, 102, 2, d(2026, 1, 7), D("6250"), "expired"),
            (203, 11, 103, 2, d(2026, 4, 2), D("3500"), "active"), (204, 13, 104, 1, d(2026, 4, 9), D("1000"), "active"),
        ],
        "claims": [
            (301, 201, 1, d(2025, 11, 5), "camera stolen", "approved"), (302, 202, 2, d(2026, 2, 12), "fever", "approved"),
            (303, 202, 3, d(2026, 2, 15), "storm", "rejected"), (304, 203, 2, d(2026, 4, 30), "ear ache", "pending"),
        ],
        "assessments": [
            (401, 301, d(2025, 11, 10), None, "approved", D("600")), (402, 302, d(2026, 2, 25), None, "approved", D("4500")),
            (403, 303, d(2026, 2, 26), None, "rejected", D("0")),
        ],
        "payouts": [(501, 301, D("600"), d(2025, 11, 12), "cash"), (502, 302, D("4500"), d(2026, 3, 1), "bank_transfer")],
        "audit_log": list(audit),
    }
    return Portfolio(**{n: spark.createDataFrame(v, SCHEMAS[n]) for n, v in rows.items()})


@pytest.fixture(scope="module")
def p(spark):
    return seed(spark)


def test_premiums_match_stored(p):
    rows = pricing.calculate_premiums(p).join(p.contracts.select("contract_id", "total_premium"), "contract_id")
    assert all(r.premium == r.total_premium for r in rows.collect())


def test_catalog_and_lists(p):
    assert [r.plan_id for r in catalog.active_plans(p).orderBy("plan_id").collect()] == [1, 2]
    assert [r.region_id for r in catalog.regions_by_risk(p).orderBy("position").collect()] == [10, 20, 30]
    assert sorted(r.contract_id for r in reports.active_contracts(p).collect()) == [203, 204]
    assert [r.claim_id for r in reports.pending_claims(p).collect()] == [304]


@pytest.mark.parametrize("days,expected", [(10, {203: 5}), (30, {203: 5, 204: 24})])
def test_upcoming_expiries(p, days, expected):
    rows = reports.upcoming_expiries(p, TODAY, days).collect()
    assert {r.contract_id: r.days_until_expiry for r in rows} == expected


def test_monthly_payouts(p):
    got = [(r.payout_year, r.payout_month, r.total_amount, r.avg_amount)
           for r in reports.monthly_payout_summary(p).orderBy("position").collect()]
    assert got == [(2026, 3, D("4500.00"), D("4500")), (2025, 11, D("600.00"), D("600"))]


def test_contract_summary(p):
    rows = reports.contract_claim_summary(p).orderBy("position").collect()
    assert [r.contract_id for r in rows][:2] == [202, 201]
    assert {r.contract_id: (r.total_claims, r.approved_claims, r.total_paid_out, r.success_rate) for r in rows} == {
        201: (1, 1, D("600.00"), D("100.00")), 202: (2, 1, D("4500.00"), D("50.00")),
        203: (1, 0, D("0.00"), D("0.00")), 204: (0, 0, D("0.00"), D("0.00")),
    }


def test_claim_type_figures(p):
    stats = {r.claim_type_id: (r.total_claims, r.approved, r.rejected, r.total_paid_out)
             for r in reports.claim_type_stats(p).collect()}
    assert stats == {1: (1, 1, 0, D("600.00")), 2: (2, 1, 0, D("4500.00")), 3: (1, 0, 1, D("0.00"))}
    assert [r.claim_type_id for r in reports.claim_type_costs(p).orderBy("position").collect()] == [2, 1, 3]
    share = {r.claim_type_id: r.share_pct for r in reports.claim_type_share(p).collect()}
    assert share == {1: D("25.00"), 2: D("50.00"), 3: D("25.00")}
    assert {r.contract_status: r.total for r in reports.contracts_by_status(p).collect()} == {"active": 2, "expired": 2}


def test_profitability_and_kpis(p):
    over = reports.profitability(p).first()  # contract 202 counts once for each of its two claims
    assert (over.total_premium, over.total_payouts, over.net) == (D("19000.00"), D("5100.00"), D("13900.00"))
    once = reports.profitability_premium_once(p).first()
    assert (once.total_premium, once.net) == (D("12750.00"), D("7650.00"))
    k = reports.portfolio_kpis(p).first()
    assert (k.active_contracts, k.pending_claims, k.premium_collected, k.total_paid_out) == (2, 1, D("12750.00"), D("5100.00"))
    assert analytics.payouts_over_cap(p).count() == 0


def test_reversed_trip_dates_give_a_row(spark, p):
    trips = p.trips.withColumn("return_date", F.when(F.col("trip_id") == 101, F.to_date(F.lit("0001-01-01"))).otherwise(F.col("return_date")))
    plans = p.plans.withColumn("base_premium_per_person_per_day", F.lit(D("99999.00")).cast("decimal(10,2)"))
    got = {r.contract_id: r.premium for r in pricing.calculate_premiums(p.replace(trips=trips, plans=plans)).collect()}
    assert set(got) == {201, 202, 203, 204} and got[201] is None


def _commands(spark, requests):
    base = {f.name: None for f in COMMAND_SCHEMA.fields}
    rows = []
    for seq, r in enumerate(requests, start=1):
        row = dict(base, seq=seq, received_at=dt.datetime(2026, 5, 1, 9, 0, tzinfo=dt.timezone.utc), request_date=TODAY)
        row.update(r)
        rows.append(tuple(row[f.name] for f in COMMAND_SCHEMA.fields))
    return spark.createDataFrame(rows, COMMAND_SCHEMA)


def test_lifecycle_walk_through(spark, p):
    cmds = _commands(spark, [
        {"kind": "enroll", "full_name": "Ida Holm", "date_of_birth": "1990-02-03", "national_id": "155", "phone": "0915000000"},
        {"kind": "trip", "destination": "Ridge walk", "region_id": 20, "departure_date": "2026-07-01",
         "return_date": "2026-07-11", "num_travelers": "3"},
        {"kind": "contract", "customer_id": 15, "trip_id": 106, "plan_id": 1},
        {"kind": "claim", "contract_id": 205, "claim_type_id": 1, "incident_description": "boots stolen"},
        {"kind": "claim", "contract_id": 205, "claim_type_id": 3},
        {"kind": "claim", "contract_id": 201, "claim_type_id": 3},
        {"kind": "assess", "claim_id": 305, "result": "approved", "approved_amount": "700", "assessor_note": "ok"},
        {"kind": "trip_status", "trip_id": 106, "trip_status": "completed"},
    ])
    run = run_lifecycle(p, cmds, Context(as_of=TODAY))
    got = {r.seq: (r.outcome, r.reason, r.new_id) for r in run.outcomes.collect()}
    assert [got[i] for i in (1, 2, 3, 4)] == [("accepted", None, 15), ("accepted", None, 106), ("accepted", None, 205), ("accepted", None, 305)]
    assert got[5] == ("rejected", "ANNUAL_LIMIT_REACHED", None) and got[6] == ("rejected", "CONTRACT_NOT_ACTIVE", None)
    assert got[7] == ("accepted", None, 404)
    new = run.portfolio
    signed = new.contracts.filter("contract_id = 205").first()
    assert (signed.total_premium, signed.contract_status) == (D("3750.00"), "expired")
    assert [(r.payout_id, r.amount) for r in new.payouts.filter("claim_id = 305").collect()] == [(503, D("700.00"))]
    once = reports.profitability_premium_once(new).first()
    assert (once.total_premium, once.total_payouts) == (D("16500.00"), D("5800.00"))
    assert [r.claim_id for r in reports.pending_claims(new).collect()] == [304]


def test_audit_walk_through(spark):
    run = run_lifecycle(seed(spark), _commands(spark, [
        {"kind": "trip_status", "trip_id": 103, "trip_status": "completed"},
        {"kind": "assess", "claim_id": 304, "result": "approved", "approved_amount": "1200.50", "assessor_note": "ok"},
    ]), Context(as_of=TODAY, actor="auditor"))
    got = [(r.log_id, r.table_name, r.action, r.record_id, r.old_status, r.new_status, r.note, r.db_user)
           for r in run.audit.orderBy("log_id").collect()]
    assert got == [
        (1, "Contracts", "UPDATE", 203, "active", "expired", None, "auditor"),
        (2, "Claims", "UPDATE", 304, "pending", "approved", None, "auditor"),
        (3, "Payouts", "INSERT", 503, None, "created", "ClaimID=304 Amount=1200.50", "auditor"),
    ]


def _run(spark, p, requests):
    run = run_lifecycle(p, _commands(spark, requests), Context(as_of=TODAY))
    return {r.seq: (r.outcome, r.reason) for r in run.outcomes.collect()}


def test_contract_reasons(spark, p):
    tomorrow = (TODAY + dt.timedelta(days=1)).isoformat()
    got = _run(spark, p, [
        {"kind": "trip", "destination": "Pier", "region_id": 10, "departure_date": TODAY.isoformat(),
         "return_date": "2026-05-05", "num_travelers": "1"},
        {"kind": "trip", "destination": "Pier", "region_id": 10, "departure_date": tomorrow,
         "return_date": "2026-05-05", "num_travelers": "1"},
        {"kind": "contract", "customer_id": 11, "trip_id": 106, "plan_id": 1},
        {"kind": "contract", "customer_id": 99, "trip_id": 107, "plan_id": 1},
        {"kind": "contract", "customer_id": 11, "trip_id": 107, "plan_id": 1},
        {"kind": "contract", "customer_id": 12, "trip_id": 107, "plan_id": 1},
        {"kind": "contract", "customer_id": 11, "trip_id": 999, "plan_id": 3},
        {"kind": "contract", "customer_id": 11, "trip_id": 999, "plan_id": 77},
    ])
    assert got[3] == ("rejected", "DEPARTURE_NOT_FUTURE")
    assert got[4] == ("rejected", "CUSTOMER_NOT_FOUND")
    assert got[5] == ("accepted", None)
    assert got[6] == ("rejected", "TRIP_ALREADY_INSURED")
    assert got[7] == ("rejected", "PLAN_INACTIVE")
    assert got[8] == ("rejected", "PLAN_NOT_FOUND")


def test_quota_counts_stored_claims_per_calendar_year(spark, p):
    claim = {"kind": "claim", "contract_id": 203, "claim_type_id": 1}
    got = _run(spark, p, [
        claim | {"request_date": d(2026, 12, 31)}, claim | {"request_date": d(2026, 12, 31)},
        claim | {"request_date": d(2027, 1, 1)}, claim | {"contract_id": 99},
    ])
    assert got == {1: ("accepted", None), 2: ("rejected", "ANNUAL_LIMIT_REACHED"), 3: ("accepted", None),
                   4: ("rejected", "CONTRACT_NOT_FOUND")}


def test_assessment_sequence_and_uncapped_payout(spark, p):
    run = run_lifecycle(p, _commands(spark, [
        {"kind": "assess", "claim_id": 304, "result": "approved", "approved_amount": "0", "assessor_note": "x"},
        {"kind": "assess", "claim_id": 304, "result": "approved", "approved_amount": "99000000", "assessor_note": "x"},
        {"kind": "assess", "claim_id": 304, "result": "rejected", "approved_amount": "5", "assessor_note": "x"},
        {"kind": "assess", "claim_id": 301, "result": "approved", "approved_amount": "5", "assessor_note": "x"},
        {"kind": "assess", "claim_id": 999, "result": "approved", "approved_amount": "5", "assessor_note": "x"},
        {"kind": "assess", "claim_id": 304, "result": "approve", "approved_amount": "5", "assessor_note": "x"},
    ]), Context(as_of=TODAY))
    got = {r.seq: (r.outcome, r.reason) for r in run.outcomes.collect()}
    assert got == {1: ("rejected", "PAYOUT_NOT_POSITIVE"), 2: ("accepted", None), 3: ("rejected", "ALREADY_ASSESSED"),
                   4: ("rejected", "ALREADY_ASSESSED"), 5: ("rejected", "CLAIM_NOT_FOUND"),
                   6: ("rejected", "INVALID_RESULT")}
    paid = run.portfolio.payouts.filter(F.col("claim_id") == 304).first()
    assert paid.amount == D("99000000.00") and paid.payment_method == "bank_transfer"


def test_rates_use_assessments_and_empty_portfolio(spark, p):
    relabelled = p.replace(claims=p.claims.withColumn(
        "claim_status", F.when(F.col("claim_id") == 304, "approved").otherwise(F.col("claim_status"))))
    rates = {r.contract_id: (r.total_claims, r.approved_claims) for r in reports.claim_success_rates(relabelled).collect()}
    assert rates[203] == (1, 0)
    empty = Portfolio(**{n: df.limit(0) for n, df in p.tables().items()})
    over = reports.profitability(empty).first()
    assert (over.total_premium, over.total_payouts, over.net) == (None, D("0.00"), None)
    k = reports.portfolio_kpis(empty).first()
    assert (k.active_contracts, k.pending_claims, k.premium_collected, k.total_paid_out) == (0, 0, D("0.00"), D("0.00"))


def test_history_load_accounts_for_every_row(spark, p, tmp_path):
    from travel_cover.plans.maintenance import load_portfolio_history

    extra = spark.createDataFrame([
        (11, "Ngô Đình Sơn", d(1971, 5, 9), "111", "0911", None, None),  # an identical copy
        (16, "Second Ana", d(1988, 8, 8), "122", "0916", None, None),  # a national id that is taken
        (17, None, d(1988, 8, 8), "177", "0917", None, None),  # no name
    ], p.customers.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ").replace(",", ", "))
    orphan = spark.createDataFrame([(901, 302, D("5"), d(2026, 3, 1), "cash")], p.payouts.schema)
    dirty = p.replace(customers=p.customers.union(extra), claims=p.claims.filter("claim_id != 301"), payouts=p.payouts.union(orphan))
    got = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
           for r in load_portfolio_history(spark, dirty, str(tmp_path / "out")).collect()}
    assert got["customers"] == (7, 4, 3)
    assert got["payouts"] == (3, 1, 2)  # one without its claim, one paid twice
    assert got["assessments"] == (3, 2, 1)
    assert all(read == loaded + held for read, loaded, held in got.values())

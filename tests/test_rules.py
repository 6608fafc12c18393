"""Edge cases of the rules, on small rows built here (names, ids and texts
are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from travel_cover.functions.money import half_up_ratio, rounded_price_text, whole_vnd_text
from travel_cover.model import COMMAND_SCHEMA, SCHEMAS, Portfolio
from travel_cover.operators import lifecycle as L
from travel_cover.operators import quality
from travel_cover.operators.pricing import exact_premium, premium_columns
from travel_cover.operators.requests import check_intake, intake_requests, normalize_requests


def _one(spark, column):
    return spark.range(1).select(column.alias("v")).first().v


def test_half_up_ratio_rounds_once(spark):
    assert _one(spark, half_up_ratio(F.lit(2300), F.lit(160), 2, 5)) == Decimal("14.38")
    assert _one(spark, half_up_ratio(F.lit(600), F.lit(11), 1, 4)) == Decimal("54.5")
    assert _one(spark, half_up_ratio(F.lit(500), F.lit(200), 0, 14)) == Decimal("3")
    assert _one(spark, half_up_ratio(F.lit(1), F.lit(0), 2, 5)) is None


def test_money_text(spark):
    assert _one(spark, rounded_price_text(F.lit(Decimal("8500.50")))) == "8,501"
    assert _one(spark, rounded_price_text(F.lit(Decimal("24750.25")))) == "24,750"
    assert _one(spark, whole_vnd_text(F.lit(Decimal("1234567.89")))) == "1,234,567 ₫"
    assert _one(spark, whole_vnd_text(F.lit(None).cast("decimal(10,2)"))) == "—"


def test_premium_rounding_and_range(spark):
    small = exact_premium(F.lit(Decimal("0.67")), F.lit(1), F.lit(1), F.lit(Decimal("1.50")))
    assert _one(spark, premium_columns(small)[0]) == Decimal("1.01")
    at_edge = exact_premium(F.lit(Decimal("90000.00")), F.lit(50), F.lit(10), F.lit(Decimal("2.20")))
    assert _one(spark, premium_columns(at_edge)[0]) == Decimal("99000000.00")
    over = exact_premium(F.lit(Decimal("90000.00")), F.lit(50), F.lit(11), F.lit(Decimal("2.20")))
    assert _one(spark, premium_columns(over)[0]) is None
    assert _one(spark, premium_columns(over)[1]) is True


def _commands(spark, rows):
    base = {f.name: None for f in COMMAND_SCHEMA.fields}
    filled = []
    for i, r in enumerate(rows, start=1):
        row = dict(base, seq=i, received_at=dt.datetime(2026, 5, 2, 23, 30, tzinfo=dt.timezone.utc))
        row.update(r)
        filled.append(tuple(row[f.name] for f in COMMAND_SCHEMA.fields))
    return spark.createDataFrame(filled, COMMAND_SCHEMA)


def test_normalize_and_intake(spark):
    cmds = _commands(spark, [
        {"kind": "trip", "destination": " Hue \t", "region_id": 1, "departure_date": "2026-06-01\t",
         "return_date": "2026-06-05", "num_travelers": " 2 "},
        {"kind": "trip", "destination": "Hue", "region_id": 1, "departure_date": "01/06/2026",
         "return_date": "2026-06-05", "num_travelers": "2"},
        {"kind": "trip", "destination": "Hue", "region_id": 1, "departure_date": "2026-06-01",
         "return_date": "2026-06-05", "num_travelers": "two"},
        {"kind": "assess", "claim_id": 5, "result": " Approved ", "approved_amount": "1,000"},
        {"kind": "assess", "claim_id": 5, "result": "REJECTED", "approved_amount": "12,5"},
        {"kind": "assess", "claim_id": 5, "result": "approved", "approved_amount": "-3.50"},
        {"kind": "enroll", "full_name": "Made Up", "date_of_birth": "2026", "national_id": "1", "phone": "1"},
        {"kind": "claim", "contract_id": 1, "claim_type_id": 1, "incident_description": "  "},
        {"kind": "nonsense"},
        {"kind": "contract", "customer_id": 1, "plan_id": 1},
    ])
    cmds = cmds.unionByName(cmds.filter(F.col("seq") == 1))
    rows = {r.seq: r for r in normalize_requests(cmds).collect()}
    assert len(rows) == 10
    assert rows[1].destination == "Hue" and rows[1].num_travelers == 2 and rows[1].parse_error is None
    assert rows[1].departure_date == dt.date(2026, 6, 1)
    assert rows[2].parse_error == "departure_date"
    assert rows[3].parse_error == "num_travelers"
    assert rows[4].result == "approved" and rows[4].parse_error == "approved_amount"
    assert rows[5].approved_amount == Decimal("0.00") and rows[5].parse_error is None
    assert rows[6].approved_amount == Decimal("-3.50")
    assert rows[7].parse_error == "date_of_birth"
    assert rows[8].incident_description is None
    status = {r.seq: (r.status, r.reason) for r in intake_requests(cmds).collect()}
    assert status[9] == ("rejected", "BAD_KIND")
    assert status[10] == ("rejected", "MISSING_FIELD")
    assert status[2] == ("rejected", "BAD_VALUE")
    days = {r.seq: r.request_day for r in intake_requests(cmds).collect()}
    assert days[1] == dt.date(2026, 5, 2)
    checked = {r.seq: r.reason for r in check_intake(cmds).collect()}
    assert checked[8] == "BLANK_REQUIRED"


def _empty_portfolio(spark, **rows):
    return Portfolio(**{n: spark.createDataFrame(rows.get(n, []), s) for n, s in SCHEMAS.items()})


def test_row_and_key_checks(spark):
    day = dt.date(2025, 1, 1)
    p = _empty_portfolio(
        spark,
        regions=[(1, "Ân ", Decimal("1.00"), None), (2, "an", Decimal("0.00"), None), (2, "an", Decimal("0.00"), None)],
        trips=[(1, "x" * 201, 1, day, day, 0, "finished")],
    )
    rows = {(r.table_name, r.row_id, r.rule) for r in quality.check_rows(p).collect()}
    assert ("regions", 2, "CHECK:premium_multiplier") in rows
    assert ("trips", 1, "CHECK:return_date") in rows
    assert ("trips", 1, "CHECK:num_travelers") in rows
    assert ("trips", 1, "DOMAIN:trip_status") in rows
    assert ("trips", 1, "LENGTH:destination") in rows
    keys = sorted((r.key_name, r.row_id, r.kept_id) for r in quality.check_unique(p).collect())
    assert keys == [("region_id", 2, 2), ("region_name", 2, 1), ("region_name", 2, 1)]
    refs = {(r.table_name, r.row_id, r.fk_column) for r in quality.check_foreign_keys(p).collect()}
    assert refs == set()


def test_claim_quota_ignores_invalid_requests(spark):
    day = dt.date(2026, 5, 10)
    p = _empty_portfolio(
        spark,
        plans=[(1, "Basic", None, Decimal("10.00"), 2, True)],
        claim_types=[(1, "Delay", None, Decimal("100.00"), Decimal("100.00"))],
        contracts=[(1, 1, 1, 1, day, Decimal("10.00"), "active")],
        claims=[(1, 1, 1, day, None, "rejected")],
    )
    cmds = _commands(spark, [
        {"kind": "claim", "contract_id": 1, "claim_type_id": 9, "request_date": day},
        {"kind": "claim", "contract_id": 1, "claim_type_id": 1, "request_date": day},
        {"kind": "claim", "contract_id": 1, "claim_type_id": 9, "request_date": day},
        {"kind": "claim", "contract_id": 1, "claim_type_id": 1, "request_date": dt.date(2027, 1, 1)},
    ])
    from travel_cover.operators.requests import usable_requests

    got = {r.seq: r.reason for r in L.admit_claims(p, usable_requests(cmds, "claim")).collect()}
    assert got == {1: "CLAIM_TYPE_NOT_FOUND", 2: None, 3: "ANNUAL_LIMIT_REACHED", 4: None}


@pytest.mark.parametrize("statuses,expected", [
    (["completed", "upcoming", "cancelled"], ("cancelled", "expired")),
    (["ongoing"], ("ongoing", "active")),
])
def test_trip_closure_follows_first_closing_update(spark, statuses, expected):
    day = dt.date(2026, 5, 10)
    p = _empty_portfolio(
        spark,
        trips=[(1, "Hue", 1, day, day + dt.timedelta(days=3), 1, "upcoming")],
        contracts=[(1, 1, 1, 1, day, Decimal("10.00"), "active")],
    )
    cmds = _commands(spark, [{"kind": "trip_status", "trip_id": 1, "trip_status": s} for s in statuses])
    from travel_cover.operators.requests import usable_requests

    row = L.apply_trip_status(p, usable_requests(cmds, "trip_status")).result.first()
    assert (row.new_trip_status, row.new_contract_status) == expected

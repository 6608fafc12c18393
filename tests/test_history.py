"""Forecast claim costs and the rates they call for, computed again contract by
contract and month by month."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import prod

import pytest

from tests.conftest import data_root
from tests.oracle import duck
from travel_cover import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ultimate_claim_costs(spark, folder):
    path = os.path.join(data_root(), folder)
    last = 2026 * 12 + 3
    month = "year({0}) * 12 + month({0}) - 1"
    filed = dict(duck(path).sql(
        f"SELECT {month.format('filing_date')} AS f, count(*) FROM claims GROUP BY 1 HAVING f <= {last}").fetchall())
    paid = duck(path).sql(
        f"SELECT {month.format('filing_date')} AS f, {month.format('payout_date')} AS m, amount "
        f"FROM payouts JOIN claims USING (claim_id) WHERE m <= {last} AND f <= {last} AND amount IS NOT NULL").fetchall()
    total = {(f, k): float(sum(a for g, m, a in paid if g == f and m - g <= k)) for f in filed for k in range(last - f + 1)}

    def growth(k):
        months = [f for f in filed if f + k + 1 <= last]
        now = sum(total[f, k] for f in months)
        return sum(total[f, k + 1] for f in months) / now if now else 1.0

    rows = {r.filing_year * 12 + r.filing_month - 1: r for r in jobs.ultimate_claim_costs(spark, path).collect()}
    assert set(rows) == set(filed)
    for f, row in rows.items():
        factor = prod(growth(k) for k in range(last - f, last - min(filed)))
        assert row.claims == filed[f] and float(row.paid) == pytest.approx(total[f, last - f])
        assert row.development_factor == pytest.approx(factor)
        assert row.expected_total == pytest.approx(total[f, last - f] * factor)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rate_adequacy(spark, folder):
    path = os.path.join(data_root(), folder)
    con = duck(path)
    last = dt.date(2026, 4, 30)
    factor = {(r.filing_year, r.filing_month): r.development_factor for r in jobs.ultimate_claim_costs(spark, path).collect()}
    paid = defaultdict(float)
    for contract, filed, amount in con.sql(
        f"SELECT contract_id, filing_date, amount FROM payouts JOIN claims USING (claim_id) "
        f"WHERE payout_date <= DATE '{last}' AND filing_date <= DATE '{last}'"
    ).fetchall():
        paid[contract] += float(amount) * factor[filed.year, filed.month]
    want = defaultdict(lambda: [0, Decimal(0), 0.0])
    for contract, plan, region, start, end, travelers, rate, multiplier, stored in con.sql(
        "SELECT contract_id, plan_id, region_id, departure_date, return_date, num_travelers, base_premium_per_person_per_day, "
        "premium_multiplier, total_premium FROM contracts JOIN trips USING (trip_id) JOIN plans USING (plan_id) "
        "JOIN regions USING (region_id) WHERE return_date > departure_date"
    ).fetchall():
        days = (end - start).days
        price = (rate * travelers * days * multiplier).quantize(Decimal("0.01"), ROUND_HALF_UP)
        price = stored if price > Decimal("99999999.99") else price
        passed = min(max((last - start).days + 1, 0), days)
        cell = want[plan, region]
        cell[0] += 1
        cell[1] += (price * passed / days).quantize(Decimal("0.01"), ROUND_HALF_UP)
        cell[2] += paid[contract]
    rows = {(r.plan_id, r.region_id): r for r in jobs.rate_adequacy(spark, path).collect()}
    assert set(rows) == set(want) and any(cost for _, _, cost in want.values())
    for key, (contracts, earned, cost) in want.items():
        row = rows[key]
        assert (row.contracts, row.earned_premium) == (contracts, earned)
        assert row.expected_cost == pytest.approx(cost)
        assert row.cost_ratio == (pytest.approx(cost / float(earned)) if earned else None)

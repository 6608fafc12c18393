"""Approximate distinct counts and quantiles stay within their stated
relative errors of the exact values, computed here by DuckDB."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import duck
from travel_cover import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_destinations_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = dict(duck(path).sql(
        "SELECT region_id, count(DISTINCT lower(strip_accents(replace(replace(regexp_replace("
        "trim(nfc_normalize(destination), ' \t\n\r'), '\\s+', ' ', 'g'), 'Đ', 'D'), 'đ', 'd')))) "
        "FROM trips GROUP BY 1").fetchall())
    got = {r.region_id: (r.trips, r.distinct_destinations) for r in jobs.approx_distinct_destinations_by_region(spark, path).collect()}
    assert set(got) == set(exact)
    for region, (_, estimate) in got.items():
        assert abs(estimate - exact[region]) <= 0.05 * exact[region], (region, estimate, exact[region])


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_distinct_claimants_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {
        (y, m): (n, d) for y, m, n, d in duck(path).sql(
            "SELECT year(c.filing_date), month(c.filing_date), count(*), count(DISTINCT k.customer_id) "
            "FROM claims c JOIN contracts k USING (contract_id) GROUP BY 1, 2").fetchall()
    }
    got = {(r.filing_year, r.filing_month): (r.claims, r.distinct_customers)
           for r in jobs.approx_distinct_claimants_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for key, (claims, estimate) in got.items():
        assert claims == exact[key][0]
        assert abs(estimate - exact[key][1]) <= 0.05 * exact[key][1]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_payout_quantiles_within_two_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    amounts = {}
    for t, a in duck(path).sql(
            "SELECT c.claim_type_id, p.amount FROM payouts p JOIN claims c USING (claim_id)").fetchall():
        amounts.setdefault(t, []).append(float(a))
    got = {r.claim_type_id: r for r in jobs.approx_payout_quantiles(spark, path).collect()}
    assert set(got) == set(amounts)
    for t, values in amounts.items():
        values.sort()
        assert got[t].payouts == len(values)
        for q, estimate in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            exact = next(v for i, v in enumerate(values) if (i + 1) >= q * len(values))
            assert abs(estimate - exact) <= 0.02 * exact, (t, q, estimate, exact)

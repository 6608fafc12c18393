"""Checks over whole tables hold a bounded number of rows in a task and find
every violation, also where many rows share a key."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests.test_seed import seed
from travel_cover.functions import joins
from travel_cover.model import SCHEMAS
from travel_cover.operators import quality
from travel_cover.plans import maintenance

DAY = dt.date(2026, 4, 1)


@pytest.fixture
def few_rows(monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 8)
    monkeypatch.setattr(joins, "SMALL_ROWS", 2)


def _contracts(spark):
    """40 contracts on trip 5, which is not stored, 40 on trips of their own;
    contract 3 comes three times."""
    rows = [(i, 11, 5 if i < 40 else 1000 + i, 1, DAY, Decimal(10), "active") for i in range(80)]
    return spark.createDataFrame(rows + rows[3:4] * 2 + rows[:1], SCHEMAS["contracts"])


@pytest.mark.parametrize("check", [quality.lifecycle_consistency_check, quality.check_unique, quality.check_foreign_keys])
def test_more_rows_are_dealt_to_more_tasks(spark, few_rows, capsys, check):
    check(seed(spark).replace(contracts=_contracts(spark))).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_every_row_but_the_kept_one_breaks_a_key(spark, few_rows):
    people = [(1, "A", DAY, "Ân ", "1", None, None), (2, "B", DAY, "an", "2", None, None), (3, "C", DAY, "bn", "3", None, None)]
    p = seed(spark).replace(contracts=_contracts(spark), customers=spark.createDataFrame(people, SCHEMAS["customers"]))
    found = Counter(map(tuple, quality.check_unique(p).filter("table_name IN ('contracts', 'customers')").collect()))
    want = Counter({("contracts", "trip_id", i, 0): 1 for i in range(40)})
    want += Counter({("contracts", "trip_id", 3, 0): 2, ("contracts", "contract_id", 3, 3): 2, ("contracts", "contract_id", 0, 0): 1})
    assert found == want + Counter({("customers", "national_id", 2, 1): 1})


def test_rows_without_copies_are_not_grouped(spark, capsys):
    kept, losers = maintenance._dedupe(_contracts(spark), "contracts")
    assert sorted(r.contract_id for r in kept.collect()) == [0, *range(40, 80)]
    assert Counter(r.contract_id for r in losers.collect()) == Counter([0, 3, 3, *range(1, 40)])
    kept.explain()
    assert "LeftAnti" in capsys.readouterr().out


def test_integrity_report_counts_every_violation(spark, few_rows, tmp_path):
    p = seed(spark).replace(contracts=_contracts(spark))
    report = maintenance.check_portfolio_integrity(spark, p, str(tmp_path / "report")).filter("table_name = 'contracts'")
    found = {r.rule: r.violations for r in report.collect()}
    assert (found["UNIQUE:trip_id"], found["UNIQUE:contract_id"], found["FK:trip_id"]) == (42, 3, 83)

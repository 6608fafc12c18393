"""Table sources: a round trip through an in-process embedded database gives
back exactly the stored rows, and versioned writes mark completion last."""

import os
import tempfile
import uuid

from tests.conftest import data_root
from tests.oracle import rows_of_spark
from travel_cover.model import TABLE_ORDER
from travel_cover.sources.tables import (
    is_complete, load_portfolio, read_table, read_table_jdbc, write_table_jdbc, write_version,
)

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_database_round_trip(spark):
    url = f"jdbc:derby:memory:portfolio{uuid.uuid4().hex[:8]};create=true"
    path = os.path.join(data_root(), "sf0.001")
    for name in ("plans", "contracts", "claims", "audit_log"):
        stored = read_table(spark, path, name)
        write_table_jdbc(stored, url, name, mode="overwrite", properties=DERBY)
        back = read_table_jdbc(spark, url, name, DERBY, partitions=4)
        assert back.schema == stored.schema
        assert rows_of_spark(back) == rows_of_spark(stored)


def test_versioned_write_has_marker(spark):
    path = os.path.join(data_root(), "sf0.001")
    p = load_portfolio(spark, path)
    folder = os.path.join(tempfile.mkdtemp(prefix="version-"), "v1")
    assert not is_complete(spark, folder)
    write_version(spark, {"plans": p.plans, "regions": p.regions}, folder)
    assert is_complete(spark, folder)
    assert spark.read.parquet(f"{folder}/plans.parquet").count() == p.plans.count()
    assert set(TABLE_ORDER) >= {"plans", "regions"}


def test_sql_access_matches_operators(spark):
    from decimal import Decimal

    from travel_cover.operators import pricing, reports
    from travel_cover.plans.sql_access import register_sql

    path = os.path.join(data_root(), "sf0.001")
    p = load_portfolio(spark, path)
    register_sql(spark, p)
    assert spark.sql("SELECT count(*) FROM v_active_contracts").first()[0] == reports.active_contracts(p).count()
    via_sql = {
        r.contract_id: r.v for r in spark.sql(
            "SELECT contract_id, calculate_premium(plan_id, trip_id) AS v FROM contracts WHERE contract_id <= 40"
        ).collect()
    }
    via_df = {r.contract_id: r.premium for r in pricing.calculate_premiums(p).filter("contract_id <= 40").collect()}
    assert via_sql == via_df
    rates = {
        r.contract_id: r.v for r in spark.sql(
            "SELECT contract_id, claim_success_rate(contract_id) AS v FROM contracts WHERE contract_id <= 40"
        ).collect()
    }
    want = {r.contract_id: r.success_rate for r in reports.claim_success_rates(p).filter("contract_id <= 40").collect()}
    assert rates == want and all(isinstance(v, Decimal) for v in rates.values())

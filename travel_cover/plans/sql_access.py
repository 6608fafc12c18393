"""SQL access to a portfolio: the tables and the report views as temporary
views, and pricing and success rate as SQL functions, for analysts who
prefer `spark.sql`. The views are the DataFrame operators themselves, so SQL
and DataFrame users get the same plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

from travel_cover.model import Portfolio
from travel_cover.operators import reports

VIEWS = {
    "v_active_contracts": reports.active_contracts,
    "v_pending_claims": reports.pending_claims,
    "v_monthly_payout_summary": reports.monthly_payout_summary,
    "v_contract_claim_summary": reports.contract_claim_summary,
}

# Today's premium of a stored plan and trip (null for an unknown plan, trip
# or region, or beyond the money range), and the share of a contract's claims
# approved by their assessment (0.00 without claims), both as in the
# operators.
FUNCTIONS = [
    """
    CREATE OR REPLACE TEMPORARY FUNCTION calculate_premium(p_plan BIGINT, p_trip BIGINT)
    RETURNS DECIMAL(10,2)
    RETURN (
      SELECT CASE WHEN round(pl.base_premium_per_person_per_day * CAST(t.num_travelers AS DECIMAL(10,0))
                            * CAST(datediff(t.return_date, t.departure_date) AS DECIMAL(10,0))
                            * r.premium_multiplier, 2) <= 99999999.99
                  THEN CAST(round(pl.base_premium_per_person_per_day * CAST(t.num_travelers AS DECIMAL(10,0))
                            * CAST(datediff(t.return_date, t.departure_date) AS DECIMAL(10,0))
                            * r.premium_multiplier, 2) AS DECIMAL(10,2)) END
      FROM trips t JOIN plans pl ON pl.plan_id = p_plan JOIN regions r ON r.region_id = t.region_id
      WHERE t.trip_id = p_trip
    )
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION claim_success_rate(p_contract BIGINT)
    RETURNS DECIMAL(5,2)
    RETURN (
      SELECT CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(5,2))
                  ELSE CAST(floor((20000 * CAST(count_if(a.result = 'approved') AS DECIMAL(38,0)) + count(*))
                                  / (2 * count(*))) / 100 AS DECIMAL(5,2)) END
      FROM claims c LEFT JOIN assessments a ON a.claim_id = c.claim_id
      WHERE c.contract_id = p_contract
    )
    """,
]


def register_sql(spark: SparkSession, p: Portfolio) -> list[str]:
    """Registers the ten tables, the report views and the SQL functions;
    returns the view names."""
    names = []
    for name, df in p.tables().items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, build in VIEWS.items():
        build(p).createOrReplaceTempView(name)
        names.append(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
    return names

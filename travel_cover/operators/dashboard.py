"""The dashboard's figures as one table, and how they move when rows change.

Every figure is a sum over contracts, claims or payouts. So after a job it is
enough to work out the part that the changed rows belong to, as it was and as it
is, and to add the difference to the figures held so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.model import Portfolio
from travel_cover.operators import reports
from travel_cover.operators.lifecycle import named
from travel_cover.session import cut_lineage

MONEY = "decimal(20,2)"
FIGURES = {
    "portfolio_kpis": ["active_contracts", "pending_claims", "premium_collected", "total_paid_out"],
    "monthly_payout_summary": ["num_payouts", "total_amount"],
    "claim_type_stats": ["total_claims", "approved", "rejected", "total_paid_out"],
}


def dashboard_figures(p: Portfolio) -> DataFrame:
    """Headline numbers, monthly payouts and claim type figures: one row per
    report, item (all, payout month or claim type) and figure."""
    p = reports.prepared(p)
    items = {
        "portfolio_kpis": reports.portfolio_kpis(p).withColumn("item", F.lit("all")),
        "monthly_payout_summary": reports.monthly_payouts(p.payouts).withColumn(
            "item", F.format_string("%04d-%02d", "payout_year", "payout_month")
        ),
        "claim_type_stats": reports.claim_type_rows(p).withColumn("item", F.col("claim_type_id").cast("string")),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(report).alias("report"), "item", F.explode(F.array(*[
            F.struct(F.lit(name).alias("figure"), F.col(name).cast(MONEY).alias("value")) for name in FIGURES[report]
        ])).alias("held")).select("report", "item", "held.*")
        for report, rows in items.items()
    ])


def _ids(key: str, *tables: DataFrame) -> DataFrame:
    return cut_lineage(reduce(DataFrame.unionByName, [table.select(key) for table in tables]).distinct())


def updated_figures(figures: DataFrame, before: Portfolio, after: Portfolio, changed: dict[str, DataFrame]) -> DataFrame:
    """`figures` of the portfolio `before` brought up to those of `after`.

    `changed` holds, per table, at least all rows that differ between the two,
    old and new ones. Only the contracts and claims they touch are summed.
    """
    contracts = _ids(
        "contract_id", changed["contracts"],
        named(before.contracts, changed["customers"], "customer_id"), named(before.contracts, changed["trips"], "trip_id"),
    )
    claims = _ids(
        "claim_id", changed["claims"], changed["assessments"], changed["payouts"], named(before.claims, contracts, "contract_id")
    )
    holding = _ids("contract_id", contracts, changed["claims"], named(before.claims, claims, "claim_id"))

    def part(p: Portfolio) -> Portfolio:
        # Written once: every report reads these rows, and the plans behind them are long.
        held = cut_lineage(named(p.contracts, holding, "contract_id"))
        return p.replace(
            contracts=held,
            customers=cut_lineage(named(p.customers, held, "customer_id")), trips=cut_lineage(named(p.trips, held, "trip_id")),
            **{name: cut_lineage(named(p.table(name), claims, "claim_id")) for name in ("claims", "assessments", "payouts")},
        )

    gone = dashboard_figures(part(before)).withColumn("value", (-F.col("value")).cast(MONEY))
    total = figures.unionByName(gone).unionByName(dashboard_figures(part(after))).groupBy("report", "item", "figure").agg(
        F.sum("value").cast(MONEY).alias("value")
    )
    # A month whose payouts were all undone is no longer listed.
    payouts = F.max(F.when(F.col("figure") == "num_payouts", F.col("value"))).over(Window.partitionBy("report", "item"))
    return total.withColumn("payouts", payouts).filter("payouts IS NULL OR payouts > 0").drop("payouts")

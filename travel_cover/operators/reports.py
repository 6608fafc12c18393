"""Portfolio reports: the joins and aggregates behind the views, the report
menu and the dashboard.

Design notes for large portfolios:
- Claims are the largest table and one group contract may hold a tenth of
  them. Every per-contract or per-type figure is aggregated (with map-side
  partial aggregation) before it is joined to anything, so a hot contract
  costs one partial row per task instead of a hot join key.
- Assessments and payouts hold at most one row per claim (claim_id is a
  declared unique key of both), so they join claims directly on claim_id;
  at scale that is one co-partitioned sort-merge join per table.
- Dimension tables (regions, plans, claim types) are tiny; Spark broadcasts
  them by its size threshold and falls back to a shuffle join beyond it.
- Ranks over results that grow with the data use a range-partitioned global
  rank, never a single-partition window.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.functions.money import cents, half_up_ratio, whole_vnd_text
from travel_cover.functions.ranking import global_position, small_position
from travel_cover.model import OPEN_CLAIM_STATUSES, Portfolio
from travel_cover.session import cut_lineage



def _zero_money() -> Column:
    return F.lit(0).cast("decimal(20,2)")


def _sum_money(c: Column) -> Column:
    return F.sum(c).cast("decimal(20,2)")


def assessment_per_claim(p: Portfolio) -> DataFrame:
    """Per assessed claim: whether its assessment approved or rejected it."""
    return p.assessments.select(
        "claim_id",
        (F.col("result") == "approved").alias("is_approved"),
        (F.col("result") == "rejected").alias("is_rejected"),
    )


def payout_per_claim(p: Portfolio) -> DataFrame:
    """Per paid claim: its paid amount."""
    return p.payouts.select("claim_id", F.col("amount").alias("paid"))


def claim_outcomes(p: Portfolio) -> DataFrame:
    """Every stored claim with its approval flags and paid amount."""
    return (
        p.claims.select("claim_id", "contract_id", "claim_type_id")
        .join(assessment_per_claim(p), "claim_id", "left")
        .join(payout_per_claim(p), "claim_id", "left")
    )


def _outcome_counts(p: Portfolio, *key: str) -> DataFrame:
    """Per key: claims, those approved and rejected by assessment, paid out."""
    if isinstance(p, PreparedPortfolio):
        return p.outcome_counts.groupBy(*key).agg(
            *[F.sum(c).alias(c) for c in ("total_claims", "approved", "rejected")],
            _sum_money(F.col("total_paid_out")).alias("total_paid_out"),
        )
    return claim_outcomes(p).groupBy(*key).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.coalesce(F.col("is_approved"), F.lit(False))).alias("approved"),
        F.count_if(F.coalesce(F.col("is_rejected"), F.lit(False))).alias("rejected"),
        _sum_money(F.col("paid")).alias("total_paid_out"),
    )


def contract_claim_totals(p: Portfolio) -> DataFrame:
    """Per contract id that has claims: claims, approved claims, paid out."""
    return _outcome_counts(p, "contract_id").select(
        "contract_id", "total_claims", F.col("approved").alias("approved_claims"), "total_paid_out"
    )


def insured_trips(p: Portfolio) -> DataFrame:
    """Each contract with its customer and trip."""
    if isinstance(p, PreparedPortfolio):
        return p.insured_trips
    return (
        p.contracts.select("contract_id", "customer_id", "trip_id", "plan_id", "total_premium", "contract_status")
        .join(p.customers.select("customer_id", F.col("full_name").alias("customer_name"), "phone"), "customer_id")
        .join(p.trips.select("trip_id", "destination", "region_id", "departure_date", "return_date", "num_travelers"), "trip_id")
        .drop("customer_id", "trip_id")
    )


@dataclasses.dataclass(frozen=True)
class PreparedPortfolio(Portfolio):
    """A portfolio with the joins of its large tables that several reports
    share, each written once."""

    insured_trips: DataFrame | None = None
    outcome_counts: DataFrame | None = None


def prepared(p: Portfolio) -> PreparedPortfolio:
    """`p` for a job that builds several reports of it."""
    return PreparedPortfolio(
        **p.tables(), highest_ids=p.highest_ids, insured_trips=cut_lineage(insured_trips(p)),
        outcome_counts=cut_lineage(_outcome_counts(p, "contract_id", "claim_type_id")),
    )


def success_rate(approved: Column, total: Column) -> Column:
    """100 x approved / total, half up to 2 places; 0.00 without claims."""
    return F.coalesce(half_up_ratio(approved * F.lit(100), total, 2, 5), F.lit(0).cast("decimal(5,2)"))


def claim_success_rates(p: Portfolio) -> DataFrame:
    """Per stored contract: claims, approvals by assessment, success rate."""
    totals = contract_claim_totals(p).select("contract_id", "total_claims", "approved_claims")
    out = p.contracts.select("contract_id").join(totals, "contract_id", "left")
    total = F.coalesce("total_claims", F.lit(0)).cast("long")
    approved = F.coalesce("approved_claims", F.lit(0)).cast("long")
    return out.select(
        "contract_id",
        total.alias("total_claims"),
        approved.alias("approved_claims"),
        success_rate(approved, total).alias("success_rate"),
    )


def _summary_rows(p: Portfolio) -> DataFrame:
    contracts = insured_trips(p).join(p.plans.select("plan_id", "plan_name"), "plan_id")
    totals = contract_claim_totals(p)
    out = contracts.join(totals, "contract_id", "left")
    total = F.coalesce("total_claims", F.lit(0)).cast("long")
    approved = F.coalesce("approved_claims", F.lit(0)).cast("long")
    return out.select(
        "contract_id",
        "customer_name",
        "destination",
        "plan_name",
        "total_premium",
        total.alias("total_claims"),
        approved.alias("approved_claims"),
        F.coalesce("total_paid_out", _zero_money()).alias("total_paid_out"),
        success_rate(approved, total).alias("success_rate"),
    )


def contract_claim_summary(p: Portfolio) -> DataFrame:
    """What each contract earned and cost: premium, claims, approvals, paid
    out and success rate, ranked by paid out (highest first)."""
    return global_position(_summary_rows(p), [F.col("total_paid_out").desc_nulls_last(), F.col("contract_id").asc_nulls_last()])


def active_contracts(p: Portfolio) -> DataFrame:
    """Contracts in status active, whatever their dates, with details."""
    return (
        insured_trips(p).filter(F.col("contract_status") == "active")
        .join(p.regions.select("region_id", "region_name"), "region_id")
        .join(p.plans.select("plan_id", "plan_name", "max_claims_per_year"), "plan_id")
        .select(
            "contract_id", "customer_name", "phone", "destination", "region_name", "departure_date",
            "return_date", "num_travelers", "plan_name", "max_claims_per_year", "total_premium", "contract_status",
        )
    )


def _open_claims(p: Portfolio) -> DataFrame:
    return (
        p.claims.filter(F.col("claim_status").isin(*OPEN_CLAIM_STATUSES))
        .join(insured_trips(p).select("contract_id", "customer_name", "phone", "destination"), "contract_id")
        .join(
            p.claim_types.select(
                "claim_type_id", F.col("type_name").alias("claim_type"), "coverage_percentage", "max_coverage_amount"
            ),
            "claim_type_id",
        )
        .select(
            "claim_id", "filing_date", "customer_name", "phone", "destination", "claim_type",
            "coverage_percentage", "max_coverage_amount", "incident_description", "claim_status",
        )
    )


def pending_claims(p: Portfolio) -> DataFrame:
    """The assessment queue: open claims, oldest first."""
    return global_position(_open_claims(p), ["filing_date", "claim_id"])


def claim_details(p: Portfolio, claim_ids: DataFrame | None = None) -> DataFrame:
    """Full record of each claim: type terms, customer, destination, and its
    assessment and payout when present. `claim_ids` (a claim_id column)
    restricts it to those claims."""
    claims = p.claims
    if claim_ids is not None:
        claims = claims.join(claim_ids.select("claim_id").distinct(), "claim_id", "left_semi")
    assessment = p.assessments.select(
        "claim_id", F.col("result").alias("assessment_result"), "approved_amount", "assessor_note"
    )
    payout = p.payouts.select(
        "claim_id", F.col("amount").alias("payout_amount"), "payout_date", "payment_method"
    )
    return (
        claims.join(p.contracts.select("contract_id", "customer_id", "trip_id"), "contract_id")
        .join(p.customers.select("customer_id", F.col("full_name").alias("customer_name")), "customer_id")
        .join(p.trips.select("trip_id", "destination"), "trip_id")
        .join(
            p.claim_types.select(
                "claim_type_id", F.col("type_name").alias("claim_type"), "coverage_percentage", "max_coverage_amount"
            ),
            "claim_type_id",
        )
        .join(assessment, "claim_id", "left")
        .join(payout, "claim_id", "left")
        .select(
            "claim_id", "filing_date", "claim_status", "incident_description", "claim_type",
            "coverage_percentage", "max_coverage_amount", "customer_name", "destination",
            "assessment_result", "approved_amount", "assessor_note", "payout_amount", "payout_date",
            "payment_method",
        )
    )


CLAIM_DETAIL_FIELDS = [
    "claim_id", "filing_date", "claim_status", "incident_description", "claim_type", "coverage_percentage",
    "max_coverage_amount", "customer_name", "destination", "assessment_result", "approved_amount",
    "assessor_note", "payout_amount", "payout_date", "payment_method",
]


def claim_record_fields(p: Portfolio, claim_ids: DataFrame) -> DataFrame:
    """The assessor's record view: one (claim_id, field, value) row per
    column of the claim's full record, values as text and 'None' for null."""
    details = claim_details(p, claim_ids)
    as_text = [
        F.coalesce(
            F.date_format(F.col(c), "yyyy-MM-dd") if c in ("filing_date", "payout_date") else F.col(c).cast("string"),
            F.lit("None"),
        ).alias(c)
        for c in CLAIM_DETAIL_FIELDS
    ]
    wide = details.select(F.col("claim_id").alias("_id"), *as_text)
    long = wide.unpivot("_id", CLAIM_DETAIL_FIELDS, "field", "value")
    return long.select(F.col("_id").alias("claim_id"), "field", "value")


def upcoming_expiries(p: Portfolio, as_of: dt.date, days_ahead: int = 30) -> DataFrame:
    """Active contracts whose trip returns from as_of to as_of + days_ahead,
    soonest first, with the days left."""
    day = F.lit(as_of)
    trips = p.trips.filter(F.col("return_date").between(day, F.date_add(day, days_ahead))).select(
        "trip_id", "destination", "return_date"
    )
    rows = (
        p.contracts.filter(F.col("contract_status") == "active")
        .join(trips, "trip_id")
        .join(p.customers.select("customer_id", "full_name", "phone"), "customer_id")
        .join(p.plans.select("plan_id", "plan_name"), "plan_id")
        .select(
            "contract_id", "full_name", "phone", "destination", "return_date",
            F.datediff("return_date", day).cast("int").alias("days_until_expiry"), "plan_name",
        )
    )
    return global_position(rows, ["return_date", "contract_id"])


def monthly_payouts(payouts: DataFrame) -> DataFrame:
    return payouts.groupBy(
        F.year("payout_date").alias("payout_year"), F.month("payout_date").alias("payout_month")
    ).agg(F.count(F.lit(1)).alias("num_payouts"), _sum_money(F.col("amount")).alias("total_amount"))


def mean_whole(total: Column, count: Column) -> Column:
    """total / count rounded half up once to whole VND, as decimal(14,0)."""
    return half_up_ratio(cents(total), count * F.lit(100), 0, 14)


def monthly_payout_summary(p: Portfolio) -> DataFrame:
    """Per payout month: payouts, total and mean in whole VND, newest first.
    Months are few (one per calendar month), so ranking them is cheap."""
    monthly = monthly_payouts(p.payouts).withColumn("avg_amount", mean_whole(F.col("total_amount"), F.col("num_payouts")))
    return small_position(monthly, [F.col("payout_year").desc_nulls_last(), F.col("payout_month").desc_nulls_last()]).select(
        F.col("payout_year").cast("int"), F.col("payout_month").cast("int"), "num_payouts", "total_amount",
        "avg_amount", "position",
    )


def monthly_payout_series(p: Portfolio) -> DataFrame:
    """Monthly payout totals and means labelled YYYY-MM, for charting."""
    monthly = monthly_payouts(p.payouts)
    return monthly.select(
        F.format_string("%04d-%02d", "payout_year", "payout_month").alias("month_label"),
        "total_amount",
        mean_whole(F.col("total_amount"), F.col("num_payouts")).alias("avg_amount"),
    )


def claim_type_rows(p: Portfolio) -> DataFrame:
    counts = _outcome_counts(p, "claim_type_id")
    out = p.claim_types.select("claim_type_id", "type_name").join(counts, "claim_type_id", "left")
    total = F.coalesce("total_claims", F.lit(0)).cast("long")
    approved = F.coalesce("approved", F.lit(0)).cast("long")
    return out.select(
        "claim_type_id",
        "type_name",
        total.alias("total_claims"),
        approved.alias("approved"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        half_up_ratio(approved * F.lit(100), total, 1, 4).alias("approval_rate"),
        F.coalesce("total_paid_out", _zero_money()).alias("total_paid_out"),
    )


def claim_type_stats(p: Portfolio) -> DataFrame:
    """Per claim type, unused ones too: claims, approvals, rejections,
    approval rate to 1 place, paid out; most claims first."""
    return small_position(claim_type_rows(p), [F.col("total_claims").desc_nulls_last(), F.col("claim_type_id").asc_nulls_last()])


def claim_type_costs(p: Portfolio) -> DataFrame:
    """Per claim type: claims, approvals and paid out, costliest first."""
    rows = claim_type_rows(p).select("claim_type_id", "type_name", "total_claims", "approved", "total_paid_out")
    return small_position(rows, [F.col("total_paid_out").desc_nulls_last(), F.col("claim_type_id").asc_nulls_last()])


def claim_type_share(p: Portfolio) -> DataFrame:
    """Each claimed type's share of all claims, to 2 places."""
    rows = claim_type_rows(p).filter(F.col("total_claims") > 0)
    # One row per claim type, so a window over all rows is tiny.
    grand = F.sum("total_claims").over(Window.partitionBy())
    return rows.select(
        "claim_type_id",
        "type_name",
        "total_claims",
        half_up_ratio(F.col("total_claims") * F.lit(100), grand, 2, 5).alias("share_pct"),
    )


def decisions_by_type(p: Portfolio) -> DataFrame:
    """Approved and rejected counts per claim type, one row per decision."""
    rows = claim_type_rows(p).select("claim_type_id", "type_name", "approved", "rejected")
    return rows.unpivot(["claim_type_id", "type_name"], ["approved", "rejected"], "decision", "claims")


def contracts_by_status(p: Portfolio) -> DataFrame:
    """Number of stored contracts in each status present."""
    return p.contracts.groupBy("contract_status").agg(F.count(F.lit(1)).alias("total"))


def profitability(p: Portfolio) -> DataFrame:
    """Premium, payouts and net as the established profitability check
    counts them: each contract's premium once per claim.

    The per-claim repetition is computed as premium x claims per contract,
    so no contract-claim row pairs are ever materialised."""
    per_contract = (
        p.claims.select("claim_id", "contract_id")
        .join(payout_per_claim(p), "claim_id", "left")
        .groupBy("contract_id")
        .agg(F.count(F.lit(1)).alias("n_claims"), F.sum("paid").alias("paid"))
    )
    rows = p.contracts.select("contract_id", "total_premium").join(per_contract, "contract_id", "left")
    weight = F.greatest(F.coalesce("n_claims", F.lit(0)), F.lit(1))
    agg = rows.agg(
        F.sum(F.col("total_premium") * weight).cast("decimal(20,2)").alias("total_premium"),
        F.coalesce(F.sum("paid").cast("decimal(20,2)"), _zero_money()).alias("total_payouts"),
    )
    return agg.select(
        "total_premium", "total_payouts", (F.col("total_premium") - F.col("total_payouts")).cast("decimal(21,2)").alias("net")
    )


def profitability_premium_once(p: Portfolio) -> DataFrame:
    """Premium counted once per contract against all payouts on its claims."""
    paid = (
        p.payouts.select("claim_id", "amount")
        .join(p.claims.select("claim_id", "contract_id"), "claim_id")
        .groupBy("contract_id")
        .agg(F.sum("amount").alias("paid"))
    )
    agg = (
        p.contracts.select("contract_id", "total_premium")
        .join(paid, "contract_id", "left")
        .agg(F.sum("total_premium").alias("premium"), F.sum("paid").alias("paid"))
    )
    return agg.select(
        F.col("premium").cast("decimal(20,2)").alias("total_premium"),
        F.coalesce(F.col("paid").cast("decimal(20,2)"), _zero_money()).alias("total_payouts"),
        (F.col("premium") - F.coalesce(F.col("paid"), F.lit(0))).cast("decimal(21,2)").alias("net"),
    )


def portfolio_kpis(p: Portfolio) -> DataFrame:
    """The dashboard's headline numbers in one row: the three sources are
    tagged, unioned and reduced by one global aggregate."""
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("decimal(10,2)")
    active = active_contracts(p).select(F.lit(1).cast("long").alias("a"), zero.alias("q"), none.alias("prem"), none.alias("paid"))
    pending = _open_claims(p).select(zero.alias("a"), F.lit(1).cast("long").alias("q"), none.alias("prem"), none.alias("paid"))
    money = _summary_rows(p).select(
        zero.alias("a"), zero.alias("q"), F.col("total_premium").alias("prem"),
        F.col("total_paid_out").cast("decimal(20,2)").alias("paid"),
    )
    return (
        active.unionByName(pending, allowMissingColumns=True)
        .unionByName(money, allowMissingColumns=True)
        .agg(
            F.coalesce(F.sum("a"), zero).alias("active_contracts"),
            F.coalesce(F.sum("q"), zero).alias("pending_claims"),
            F.coalesce(F.sum("prem").cast("decimal(20,2)"), _zero_money()).alias("premium_collected"),
            F.coalesce(F.sum("paid").cast("decimal(20,2)"), _zero_money()).alias("total_paid_out"),
        )
    )


def premium_vs_payout(p: Portfolio) -> DataFrame:
    """Per contract: premium against paid out, bubble size and VND text."""
    rows = _summary_rows(p)
    return rows.select(
        "contract_id",
        "customer_name",
        "total_premium",
        "total_paid_out",
        "success_rate",
        F.greatest(F.lit(10), F.col("total_claims") * 7).cast("long").alias("bubble_size"),
        whole_vnd_text(F.col("total_premium")).alias("premium_text"),
        whole_vnd_text(F.col("total_paid_out")).alias("paid_out_text"),
    )

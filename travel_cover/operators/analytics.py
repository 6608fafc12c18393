"""Underwriting analytics over the stored portfolio: loss ratios, customer
histories, premium written, settlement times, quota usage, outliers and
approximate distinct counts and quantiles.

Every figure is reduced per claim or per contract before it meets a
dimension, so a hot contract or claim type is absorbed by map-side partial
aggregation. The exact median is read off a per-type histogram of day counts
rather than by collecting each type's values into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.functions.money import cents, half_up_ratio
from travel_cover.functions.text import fold
from travel_cover.model import Portfolio
from travel_cover.operators.reports import contract_claim_totals, mean_whole, payout_per_claim


def _zero_money() -> Column:
    return F.lit(0).cast("decimal(20,2)")


def paid_per_contract(p: Portfolio) -> DataFrame:
    """Per contract id: exact sum of the payouts on its claims."""
    return (
        p.payouts.select("claim_id", "amount")
        .join(p.claims.select("claim_id", "contract_id"), "claim_id")
        .groupBy("contract_id")
        .agg(F.sum("amount").alias("paid"))
    )


def loss_ratio(paid: Column, premium: Column) -> Column:
    """paid / premium half up to 4 places; null when premium is 0."""
    return half_up_ratio(cents(paid), cents(premium), 4, 14)


def _loss_rows(contracts: DataFrame, key: str, p: Portfolio) -> DataFrame:
    rows = contracts.join(paid_per_contract(p), "contract_id", "left")
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("total_premium").cast("decimal(20,2)").alias("premium"),
        F.sum("paid").cast("decimal(20,2)").alias("paid_out"),
    )


def _loss_columns() -> list[Column]:
    premium = F.coalesce("premium", _zero_money())
    paid = F.coalesce("paid_out", _zero_money())
    return [
        F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"),
        premium.alias("premium"),
        paid.alias("paid_out"),
        loss_ratio(paid, premium).alias("loss_ratio"),
    ]


def region_loss_ratio(p: Portfolio) -> DataFrame:
    """Per stored region: contracts on its trips, premium, paid out, ratio."""
    contracts = p.contracts.select("contract_id", "trip_id", "total_premium").join(
        p.trips.select("trip_id", "region_id"), "trip_id"
    )
    per = _loss_rows(contracts, "region_id", p)
    return p.regions.select("region_id", "region_name").join(per, "region_id", "left").select(
        "region_id", "region_name", *_loss_columns()
    )


def plan_loss_ratio(p: Portfolio) -> DataFrame:
    """Per stored plan, retired too: contracts, premium, paid out, ratio."""
    per = _loss_rows(p.contracts.select("contract_id", "plan_id", "total_premium"), "plan_id", p)
    return p.plans.select("plan_id", "plan_name", "is_active").join(per, "plan_id", "left").select(
        "plan_id", "plan_name", "is_active", *_loss_columns()
    )


def customer_claim_history(p: Portfolio) -> DataFrame:
    """Per stored customer: contracts, premium, claims, approvals, received."""
    per_contract = p.contracts.select("contract_id", "customer_id", "total_premium").join(
        contract_claim_totals(p), "contract_id", "left"
    )
    per_customer = per_contract.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("total_premium").cast("decimal(20,2)").alias("premium"),
        F.sum("total_claims").alias("claims"),
        F.sum("approved_claims").alias("approved_claims"),
        F.sum("total_paid_out").cast("decimal(20,2)").alias("paid_out"),
    )
    return p.customers.select("customer_id", "full_name").join(per_customer, "customer_id", "left").select(
        "customer_id",
        "full_name",
        F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"),
        F.coalesce("premium", _zero_money()).alias("premium"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.coalesce("approved_claims", F.lit(0)).cast("long").alias("approved_claims"),
        F.coalesce("paid_out", _zero_money()).alias("paid_out"),
    )


def monthly_premium_written(p: Portfolio) -> DataFrame:
    """Per signing month: contracts, premium, mean premium, later cancelled."""
    monthly = p.contracts.groupBy(
        F.year("sign_date").cast("int").alias("sign_year"), F.month("sign_date").cast("int").alias("sign_month")
    ).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("total_premium").cast("decimal(20,2)").alias("premium"),
        F.count_if(F.col("contract_status") == "cancelled").alias("cancelled"),
    )
    return monthly.select(
        "sign_year", "sign_month", "contracts", "premium",
        mean_whole(F.col("premium"), F.col("contracts")).alias("avg_premium"), "cancelled",
    )


def _histogram_median(hist: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Exact median per key from a (key, value, count) histogram: the mean of
    the two middle values for an even total."""
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(count).over(Window.partitionBy(key))
    cum = hist.withColumn("_cum", F.sum(count).over(w)).withColumn("_n", total)
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    marked = cum.withColumn("_start", F.col("_cum") - F.col(count) + 1)
    lo = F.min(F.when((F.col("_start") <= lo_rank) & (lo_rank <= F.col("_cum")), F.col(value)))
    hi = F.min(F.when((F.col("_start") <= hi_rank) & (hi_rank <= F.col("_cum")), F.col(value)))
    return marked.groupBy(key).agg(((lo + hi) / F.lit(2.0)).alias("median"))


def claim_settlement_times(p: Portfolio) -> DataFrame:
    """Per claim type with assessed claims: exact median and max days from
    filing to decision, and mean days from filing to payout."""
    claims = p.claims.select("claim_id", "claim_type_id", "filing_date").join(
        p.claim_types.select("claim_type_id"), "claim_type_id", "left_semi"
    )
    decided = claims.join(
        p.assessments.groupBy("claim_id").agg(F.min("assessment_date").alias("assessment_date")), "claim_id"
    ).withColumn("days", F.datediff("assessment_date", "filing_date"))
    hist = decided.groupBy("claim_type_id", "days").agg(F.count(F.lit(1)).alias("n"))
    median = _histogram_median(hist, "claim_type_id", "days", "n")
    decision = hist.groupBy("claim_type_id").agg(
        F.sum("n").alias("assessed"), F.max("days").cast("int").alias("max_days_to_decision")
    )
    paid = (
        claims.join(p.payouts.groupBy("claim_id").agg(F.min("payout_date").alias("payout_date")), "claim_id")
        .groupBy("claim_type_id")
        .agg(
            F.count(F.lit(1)).alias("paid"),
            F.avg(F.datediff("payout_date", "filing_date").cast("double")).alias("mean_days_to_payout"),
        )
    )
    return (
        decision.join(median, "claim_type_id")
        .join(paid, "claim_type_id", "left")
        .select(
            "claim_type_id",
            F.col("assessed").cast("long").alias("assessed"),
            F.col("median").cast("double").alias("median_days_to_decision"),
            "max_days_to_decision",
            F.coalesce("paid", F.lit(0)).cast("long").alias("paid"),
            "mean_days_to_payout",
        )
    )


def _claims_per_contract_year(p: Portfolio) -> DataFrame:
    return p.claims.groupBy("contract_id", F.year("filing_date").cast("int").alias("filing_year")).agg(
        F.count(F.lit(1)).alias("claims")
    )


def claim_quota_usage(p: Portfolio, as_of: dt.date) -> DataFrame:
    """For active contracts: the plan's yearly quota, claims filed in
    as_of's year, and slots left."""
    year_claims = (
        p.claims.filter(F.year("filing_date") == as_of.year)
        .groupBy("contract_id")
        .agg(F.count(F.lit(1)).alias("used"))
    )
    rows = (
        p.contracts.filter(F.col("contract_status") == "active")
        .select("contract_id", "plan_id")
        .join(p.plans.select("plan_id", F.col("max_claims_per_year").alias("quota")), "plan_id")
        .join(year_claims, "contract_id", "left")
    )
    used = F.coalesce("used", F.lit(0)).cast("long")
    return rows.select(
        "contract_id", "plan_id", "quota", used.alias("used"),
        F.greatest(F.col("quota") - used, F.lit(0)).cast("long").alias("remaining"),
    )


def quota_breaches(p: Portfolio) -> DataFrame:
    """Contract-years whose stored claims exceed the plan's yearly quota."""
    quota = p.contracts.select("contract_id", "plan_id").join(
        p.plans.select("plan_id", F.col("max_claims_per_year").alias("quota")), "plan_id"
    )
    rows = _claims_per_contract_year(p).join(quota, "contract_id").filter(F.col("claims") > F.col("quota"))
    return rows.select(
        "contract_id", "filing_year", "claims", "quota", (F.col("claims") - F.col("quota")).cast("long").alias("excess")
    )


def top_claiming_contracts(p: Portfolio, top: int = 100) -> DataFrame:
    """The `top` contract ids with the most claims and their paid totals.
    The limit is the report itself; Spark keeps the best `top` rows per
    task and merges them, so no task sees more than that."""
    per = (
        p.claims.select("claim_id", "contract_id")
        .join(payout_per_claim(p), "claim_id", "left")
        .groupBy("contract_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.sum("paid").cast("decimal(20,2)").alias("paid_out"))
    )
    best = per.orderBy(F.col("claims").desc_nulls_last(), F.col("contract_id").asc_nulls_last()).limit(top)
    ranked = best.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("claims").desc_nulls_last(), F.col("contract_id").asc_nulls_last())).cast("int")
    )
    return ranked.select("contract_id", "claims", F.coalesce("paid_out", _zero_money()).alias("paid_out"), "position")


def payouts_over_cap(p: Portfolio) -> DataFrame:
    """Payouts above their claim type's coverage cap, which is never enforced."""
    rows = (
        p.payouts.select("payout_id", "claim_id", "amount")
        .join(p.claims.select("claim_id", "claim_type_id"), "claim_id")
        .join(p.claim_types.select("claim_type_id", "max_coverage_amount"), "claim_type_id")
        .filter(F.col("amount") > F.col("max_coverage_amount"))
    )
    return rows.select(
        "payout_id", "claim_id", "claim_type_id", "amount", "max_coverage_amount",
        (F.col("amount") - F.col("max_coverage_amount")).cast("decimal(11,2)").alias("excess"),
    )


def stale_trip_statuses(p: Portfolio, as_of: dt.date) -> DataFrame:
    """Upcoming or ongoing trips whose status contradicts their dates."""
    day = F.lit(as_of)
    expected = (
        F.when(F.col("return_date") < day, "completed")
        .when((F.col("departure_date") <= day) & (day <= F.col("return_date")), "ongoing")
        .otherwise("upcoming")
    )
    return (
        p.trips.filter(F.col("trip_status").isin("upcoming", "ongoing"))
        .withColumn("expected_status", expected)
        .filter(F.col("trip_status") != F.col("expected_status"))
        .select("trip_id", "trip_status", "expected_status", "departure_date", "return_date")
    )


# Approximate figures ---------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so that a
# 5% bound holds for every row with a wide margin.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 20000


def approx_distinct_destinations_by_region(p: Portfolio) -> DataFrame:
    """Per region id of stored trips: trips and an estimate of distinct
    destinations, counting case, accent and spacing variants once."""
    return p.trips.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(fold(F.col("destination")), DISTINCT_RSD).cast("double").alias("distinct_destinations"),
    )


def approx_distinct_claimants_by_month(p: Portfolio) -> DataFrame:
    """Per filing month: claims and an estimate of distinct claimants."""
    rows = p.claims.select("contract_id", "filing_date").join(
        p.contracts.select("contract_id", "customer_id"), "contract_id"
    )
    return rows.groupBy(
        F.year("filing_date").cast("int").alias("filing_year"), F.month("filing_date").cast("int").alias("filing_month")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("distinct_customers"),
    )


def approx_payout_quantiles(p: Portfolio) -> DataFrame:
    """Per claim type with payouts: count and estimated p50, p90, p99."""
    rows = p.payouts.select("claim_id", "amount").join(p.claims.select("claim_id", "claim_type_id"), "claim_id")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("claim_type_id").agg(F.count(F.lit(1)).alias("payouts"), q.alias("q"))
    return agg.select(
        "claim_type_id", "payouts",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )



# Operational planning ----------------------------------------------------------

AGE_BANDS = [(0, 7, "0-7"), (8, 30, "8-30"), (31, 90, "31-90")]
OLDEST_BAND = "91+"


def claim_backlog_by_age(p: Portfolio, as_of: dt.date) -> DataFrame:
    """Open claims per claim type and age band (days since filing on
    `as_of`: 0-7, 8-30, 31-90, 91+; claims filed after `as_of` count as 0-7),
    with the oldest filing date in each cell, for staffing the assessment
    queue. Only bands holding claims appear."""
    age = F.greatest(F.datediff(F.lit(as_of), F.col("filing_date")), F.lit(0))
    band = F.lit(OLDEST_BAND)
    for lo, hi, label in reversed(AGE_BANDS):
        band = F.when(age.between(lo, hi), F.lit(label)).otherwise(band)
    open_claims = p.claims.filter(F.col("claim_status").isin("pending", "under_review"))
    return open_claims.groupBy("claim_type_id", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_claims"), F.min("filing_date").alias("oldest_filing_date")
    )


def contract_returns_by_week(p: Portfolio, as_of: dt.date, weeks: int = 13) -> DataFrame:
    """Active contracts whose trip returns in each of the next `weeks` weeks
    (week 1 starts on `as_of`), with their premium: the expiry report rolled
    up for planning renewals and closures."""
    day = F.lit(as_of)
    rows = p.contracts.filter(F.col("contract_status") == "active").join(
        p.trips.select("trip_id", "return_date"), "trip_id"
    ).filter(F.col("return_date").between(day, F.date_add(day, 7 * weeks - 1)))
    week = (F.floor(F.datediff("return_date", day) / 7) + 1).cast("int")
    return rows.groupBy(week.alias("week")).agg(
        F.min(F.date_add(day, (week - 1) * 7)).alias("week_start"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("total_premium").cast("decimal(20,2)").alias("premium"),
    )

"""Catalog listings and key lookups: plans on sale, regions by risk, claim
types, the price list, the audit trail and fetches by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.functions.money import rounded_price_text
from travel_cover.functions.ranking import global_position, small_position
from travel_cover.model import Portfolio


def active_plans(p: Portfolio) -> DataFrame:
    """Plans currently on sale, all columns as stored."""
    return p.plans.filter(F.col("is_active"))


def regions_by_risk(p: Portfolio) -> DataFrame:
    """Regions from lowest to highest premium multiplier."""
    rows = p.regions.select("region_id", "region_name", "premium_multiplier")
    return small_position(rows, ["premium_multiplier", "region_id"]).withColumn(
        "position", F.col("position").cast("int")
    )


def claim_type_catalog(p: Portfolio) -> DataFrame:
    """All claim types with their coverage terms."""
    return p.claim_types.select(
        "claim_type_id", "type_name", "description", "coverage_percentage", "max_coverage_amount"
    )


def plan_price_list(p: Portfolio) -> DataFrame:
    """Every plan, retired too, with the daily rate as whole-VND text."""
    return p.plans.select(
        "plan_id",
        "plan_name",
        rounded_price_text(F.col("base_premium_per_person_per_day")).alias("price_text"),
        "max_claims_per_year",
        "is_active",
    )


def audit_trail(p: Portfolio) -> DataFrame:
    """The whole audit log in log-id order, with its 1-based position."""
    return global_position(p.audit_log, ["log_id"])


def trip_contract_lookup(p: Portfolio, trip_ids: DataFrame) -> DataFrame:
    """Requested trips with their status and the contract insuring each."""
    ids = trip_ids.select("trip_id").filter(F.col("trip_id").isNotNull()).distinct()
    return (
        ids.join(p.trips.select("trip_id", "trip_status"), "trip_id", "left")
        .join(p.contracts.select("trip_id", "contract_id", "contract_status"), "trip_id", "left")
        .select("trip_id", "trip_status", "contract_id", "contract_status")
    )


def claim_payout_lookup(p: Portfolio, claim_ids: DataFrame) -> DataFrame:
    """Requested claims that exist, with their status and payout if any."""
    ids = claim_ids.select("claim_id").filter(F.col("claim_id").isNotNull()).distinct()
    return (
        p.claims.select("claim_id", "claim_status")
        .join(ids, "claim_id", "left_semi")
        .join(p.payouts.select("claim_id", "payout_id", "amount", "payout_date", "payment_method"), "claim_id", "left")
    )

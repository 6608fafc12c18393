"""Trip pricing in exact decimals.

premium = daily rate x travelers x days x region multiplier, where days is
return minus departure (not an inclusive count). The exact product is a
decimal(37,4); it is rounded half up once to cents, and a value above the
decimal(10,2) range is reported as out of range instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_cover.model import Portfolio

MAX_MONEY = Decimal("99999999.99")


def exact_premium(rate: Column, travelers: Column, days: Column, multiplier: Column) -> Column:
    """Rounded (half up, 2 places) premium, not yet limited to the money range."""
    product = rate * travelers.cast("decimal(10,0)") * days.cast("decimal(10,0)") * multiplier
    return F.round(product, 2)


def premium_columns(rounded: Column) -> tuple[Column, Column]:
    """(premium within decimal(10,2) or null, out_of_range flag)."""
    over = F.coalesce(rounded > F.lit(MAX_MONEY), F.lit(False))
    premium = F.when(~over, rounded.try_cast("decimal(10,2)"))
    return premium, over


def price_trips(priced: DataFrame) -> DataFrame:
    """Add premium and out_of_range to rows carrying the rate, travelers,
    days and multiplier columns."""
    rounded = exact_premium(
        F.col("base_premium_per_person_per_day"), F.col("num_travelers"), F.col("days"), F.col("premium_multiplier")
    )
    premium, over = premium_columns(rounded)
    return priced.withColumn("premium", premium).withColumn("out_of_range", over)


def calculate_premiums(p: Portfolio, pairs: DataFrame | None = None) -> DataFrame:
    """Price each (plan_id, trip_id) pair at today's rates; by default every
    stored contract's pair. Unknown plan, trip or region gives a null
    premium."""
    base = pairs if pairs is not None else p.contracts.select("contract_id", "plan_id", "trip_id")
    trips = p.trips.select(
        "trip_id", "region_id", "num_travelers", F.datediff("return_date", "departure_date").cast("int").alias("days")
    )
    rows = (
        base.join(trips, "trip_id", "left")
        .join(p.plans.select("plan_id", "base_premium_per_person_per_day"), "plan_id", "left")
        .join(p.regions.select("region_id", "premium_multiplier"), "region_id", "left")
    )
    return price_trips(rows).select("contract_id", "plan_id", "trip_id", "days", "premium", "out_of_range")


def premium_drift(p: Portfolio) -> DataFrame:
    """Contracts whose frozen premium differs from today's price."""
    current = calculate_premiums(p).filter(F.col("premium").isNotNull())
    rows = current.join(p.contracts.select("contract_id", "sign_date", "total_premium"), "contract_id")
    return rows.select(
        "contract_id",
        "plan_id",
        "sign_date",
        "total_premium",
        F.col("premium").alias("current_premium"),
        (F.col("total_premium") - F.col("premium")).cast("decimal(11,2)").alias("drift"),
    ).filter(F.col("drift") != 0)


def quote_premiums(p: Portfolio, bookings: DataFrame) -> DataFrame:
    """Duration and premium for normalised booking rows before anything is
    stored. Null premium for unknown plan or region, missing values, or
    non-positive days or travelers."""
    days = F.datediff("return_date", "departure_date").cast("int")
    rows = (
        bookings.select("seq", "plan_id", "region_id", "num_travelers", days.alias("days"))
        .join(p.plans.select("plan_id", "base_premium_per_person_per_day"), "plan_id", "left")
        .join(p.regions.select("region_id", "premium_multiplier"), "region_id", "left")
    )
    priced = price_trips(rows)
    valid = (F.col("days") > 0) & (F.col("num_travelers") > 0)
    return priced.select(
        "seq",
        "plan_id",
        "region_id",
        "days",
        F.when(valid, F.col("premium")).alias("premium"),
        F.coalesce(valid & F.col("out_of_range"), F.lit(False)).alias("out_of_range"),
    )

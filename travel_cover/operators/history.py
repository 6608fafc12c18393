"""Figures that follow the portfolio through time: premium earned, statuses at
past month ends, travelers abroad by day, expected claim costs, and whether the
audit log tells the same story as the stored rows.

Rows are reduced to a count or sum per month, day or record before anything is
ordered, so windows run over calendar-sized tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.functions.money import cents, half_up_ratio
from travel_cover.model import Portfolio
from travel_cover.operators.pricing import calculate_premiums

FIRST_LOGGED_DAY = dt.date(2025, 6, 1)
FIRST_LOGGED_MONTH_END = dt.date(2025, 6, 30)
LAST_MONTH_END = dt.date(2026, 4, 30)


def _earned_before(day: Column, premium: Column) -> Column:
    """What a contract has earned of its premium by the days covered before `day`."""
    days = F.datediff("return_date", "departure_date")
    passed = F.greatest(F.lit(0), F.least(F.datediff(day, "departure_date"), days))
    return half_up_ratio(cents(premium) * passed, days * F.lit(100), 2, 20)


def earned_premium_by_month(p: Portfolio) -> DataFrame:
    """Per calendar month: contracts with a covered day in it and the premium
    earned by these days. Rounding applies to what a contract has earned by a
    month's end, so its months add up to its premium."""
    days = F.datediff("return_date", "departure_date")
    covered = p.contracts.select("trip_id", "total_premium").join(
        p.trips.select("trip_id", "departure_date", "return_date"), "trip_id"
    ).filter(days > 0).withColumn("month", F.explode(F.sequence(
        F.trunc("departure_date", "month").cast("date"), F.trunc(F.date_sub("return_date", 1), "month").cast("date"),
        F.expr("interval 1 month"),
    )))

    def earned_before(day: Column) -> Column:
        return _earned_before(day, F.col("total_premium"))

    return covered.groupBy(
        F.year("month").alias("cover_year"), F.month("month").alias("cover_month")
    ).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.coalesce(F.sum(earned_before(F.add_months("month", 1)) - earned_before(F.col("month"))), F.lit(0))
        .cast("decimal(20,2)").alias("earned_premium"),
    )


def month_end_statuses(
    p: Portfolio, first: dt.date = FIRST_LOGGED_MONTH_END, last: dt.date = LAST_MONTH_END
) -> DataFrame:
    """Per month end, table and status: contracts signed, or claims filed, by
    then that had the status, undoing the changes logged later."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    ends = [dt.date(month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for month in months]
    changes = p.audit_log.filter("action = 'UPDATE' AND old_status IS NOT NULL")
    before = changes.groupBy("table_name", "record_id").agg(F.array(*[
        F.min_by("old_status", F.when(F.to_date("changed_at") > F.lit(end), F.col("log_id"))) for end in ends
    ]).alias("earlier"))

    def records(table: str, rows: DataFrame, key: str, since: str, status: str) -> DataFrame:
        return rows.select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"),
            F.col(since).alias("since"), F.col(status).alias("stored"),
        )

    stored = records("Contracts", p.contracts, "contract_id", "sign_date", "contract_status").unionByName(
        records("Claims", p.claims, "claim_id", "filing_date", "claim_status")
    )
    at_ends = stored.join(before, ["table_name", "record_id"], "left").select(
        "table_name", "since", "stored", "earlier", F.posexplode(F.array(*[F.lit(end) for end in ends])).alias("i", "month_end")
    ).filter("since <= month_end")
    return at_ends.groupBy(
        "month_end", "table_name", F.coalesce(F.get("earlier", "i"), "stored").alias("status")
    ).agg(F.count(F.lit(1)).alias("records"))


def peak_travelers_abroad(p: Portfolio) -> DataFrame:
    """Per stored region: the most insured travelers there on one day, the
    first such day, and the trips under way on it."""
    insured = p.contracts.filter(~F.col("contract_status").eqNullSafe("cancelled")).select("trip_id")
    trips = p.trips.filter(
        ~F.col("trip_status").eqNullSafe("cancelled") & F.expr("return_date >= departure_date AND num_travelers >= 1")
    ).join(insured, "trip_id", "left_semi")
    travelers = F.col("num_travelers").cast("long")
    changes = trips.select("region_id", F.explode(F.array(
        F.struct(F.col("departure_date").alias("day"), travelers.alias("travelers"), F.lit(1).alias("trips")),
        F.struct(F.date_add("return_date", 1).alias("day"), (-travelers).alias("travelers"), F.lit(-1).alias("trips")),
    )).alias("change")).groupBy("region_id", "change.day").agg(
        F.sum("change.travelers").alias("travelers"), F.sum("change.trips").alias("trips")
    )
    so_far = Window.partitionBy("region_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = changes.select(
        "region_id", "day", F.sum("travelers").over(so_far).alias("travelers"), F.sum("trips").over(so_far).alias("trips")
    ).groupBy("region_id").agg(F.max(F.struct(
        "travelers", (-F.unix_date("day")).alias("earlier"), "day", "trips"
    )).alias("peak"))
    return p.regions.select("region_id", "region_name").join(peaks, "region_id", "left").select(
        "region_id", "region_name",
        F.coalesce("peak.travelers", F.lit(0)).cast("long").alias("peak_travelers"),
        F.col("peak.day").alias("peak_day"),
        F.coalesce("peak.trips", F.lit(0)).cast("long").alias("trips"),
    )


def ultimate_claim_costs(p: Portfolio, last: dt.date = LAST_MONTH_END) -> DataFrame:
    """Per filing month: claims, the amount paid so far, and what they will
    have cost once all are paid, if they develop as earlier months did."""
    last_month = last.year * 12 + last.month - 1

    def month_of(day: str) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    claims = p.claims.select("claim_id", month_of("filing_date").alias("filed")).filter(F.col("filed") <= last_month)
    months = claims.groupBy("filed").agg(F.count(F.lit(1)).alias("claims"))
    paid = p.payouts.select("claim_id", "amount", month_of("payout_date").alias("paid_in")).filter(
        F.col("paid_in") <= last_month
    ).join(claims, "claim_id").groupBy(
        "filed", F.greatest(F.col("paid_in") - F.col("filed"), F.lit(0)).alias("lag")
    ).agg(F.sum("amount").alias("amount"))
    by_lag = Window.partitionBy("filed").orderBy("lag")
    totals = months.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(last_month) - F.col("filed")))).join(
        paid, ["filed", "lag"], "left"
    ).withColumn("total", F.coalesce(F.sum("amount").over(by_lag), F.lit(0)).cast("decimal(20,2)"))
    growth = totals.withColumn("next", F.lead("total").over(by_lag)).filter("next IS NOT NULL").groupBy("lag").agg(
        F.sum("total").cast("double").alias("now"), F.sum("next").cast("double").alias("then")
    ).select("lag", F.when(F.col("now") != 0, F.col("then") / F.col("now")).otherwise(1.0).alias("growth"))
    # Growth from a lag on is still ahead of every month that is no older.
    factors = growth.withColumn(
        "filed", F.explode(F.sequence(F.lit(last_month) - F.col("lag"), F.lit(last_month)))
    ).groupBy("filed").agg(F.product("growth").alias("factor"))
    so_far = totals.groupBy("filed").agg(F.max_by("total", "lag").alias("paid"))
    factor = F.coalesce("factor", F.lit(1.0))
    return months.join(so_far, "filed").join(factors, "filed", "left").select(
        F.floor(F.col("filed") / 12).cast("int").alias("filing_year"),
        (F.col("filed") % 12 + 1).cast("int").alias("filing_month"),
        "claims", "paid", factor.alias("development_factor"),
        (F.col("paid").cast("double") * factor).alias("expected_total"),
    )


def rate_adequacy(p: Portfolio, last: dt.date = LAST_MONTH_END) -> DataFrame:
    """Per plan and region: what its contracts would have earned by the month
    end `last` at today's rates, what their claims are expected to cost, and the
    ratio. Payouts are summed per filing month before they are scaled up by what
    that month's claims still have ahead."""
    prices = calculate_premiums(p).select("contract_id", "premium", "out_of_range")
    price = F.when(F.col("out_of_range"), F.col("total_premium")).otherwise(F.col("premium"))
    contracts = (
        p.contracts.select("contract_id", "plan_id", "trip_id", "total_premium")
        .join(p.trips.select("trip_id", "region_id", "departure_date", "return_date"), "trip_id")
        .filter("return_date > departure_date")
        .join(p.plans.select("plan_id"), "plan_id").join(p.regions.select("region_id"), "region_id")
        .join(prices, "contract_id")
        .select("contract_id", "plan_id", "region_id", _earned_before(F.date_add(F.lit(last), 1), price).alias("earned"))
    )
    key = ["plan_id", "region_id"]
    earned = contracts.groupBy(*key).agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("earned").cast("decimal(20,2)").alias("earned_premium")
    )
    month = [F.year("filing_date").alias("filing_year"), F.month("filing_date").alias("filing_month")]
    claims = p.claims.filter(F.col("filing_date") <= F.lit(last)).select("claim_id", "contract_id", *month)
    paid = p.payouts.filter(F.col("payout_date") <= F.lit(last)).join(claims, "claim_id").groupBy(
        "contract_id", "filing_year", "filing_month"
    ).agg(F.sum("amount").alias("paid"))
    factors = ultimate_claim_costs(p, last).select("filing_year", "filing_month", "development_factor")
    costs = paid.join(contracts, "contract_id").groupBy(*key, "filing_year", "filing_month").agg(
        F.sum("paid").cast("double").alias("paid")
    ).join(factors, ["filing_year", "filing_month"]).groupBy(*key).agg(
        F.sum(F.col("paid") * F.col("development_factor")).alias("cost")
    )
    expected, premium = F.coalesce("cost", F.lit(0.0)), F.col("earned_premium").cast("double")
    return earned.join(costs, key, "left").select(
        *key, "contracts", "earned_premium", expected.alias("expected_cost"),
        F.when(premium != 0, expected / premium).alias("cost_ratio"),
    )


def reconcile_audit_log(p: Portfolio) -> DataFrame:
    """Per broken rule and record: payouts not logged, logged again or with
    another note, logged records that are not stored, and logged statuses that
    contradict the stored one or each other."""
    key = ["table_name", "record_id"]
    log = p.audit_log.filter(
        "(table_name IN ('Contracts', 'Claims') AND action = 'UPDATE') OR (table_name = 'Payouts' AND action = 'INSERT')"
    ).filter("record_id IS NOT NULL")
    in_order = Window.partitionBy(*key).orderBy("log_id")
    logged = log.select(
        *key, "log_id", "new_status", "note",
        (F.lag(F.lit(True)).over(in_order).isNotNull()
         & ~F.col("old_status").eqNullSafe(F.lag("new_status").over(in_order))).alias("broken"),
    ).groupBy(*key).agg(
        F.count(F.lit(1)).alias("log_rows"), F.max("broken").alias("broken"),
        F.max_by(F.struct("new_status"), "log_id").alias("last"),
        F.min("note").alias("low"), F.max("note").alias("high"), F.count("note").alias("notes"),
    )
    note = F.concat(F.lit("ClaimID="), F.col("claim_id").cast("string"), F.lit(" Amount="), F.col("amount").cast("string"))

    def records(table: str, rows: DataFrame, record: str, value: Column) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.col(record).alias("record_id"), value.alias("value"))

    stored = (
        records("Contracts", p.contracts, "contract_id", F.col("contract_status"))
        .unionByName(records("Claims", p.claims, "claim_id", F.col("claim_status")))
        .unionByName(records("Payouts", p.payouts, "payout_id", note))
        .withColumn("stored", F.lit(True))
    )
    is_payout, is_stored, is_logged = F.col("table_name") == "Payouts", F.col("stored").isNotNull(), F.col("log_rows").isNotNull()
    same_note = F.when(F.col("value").isNull(), F.col("notes") == 0).otherwise(
        (F.col("notes") == F.col("log_rows")) & (F.col("low") == F.col("value")) & (F.col("high") == F.col("value"))
    )
    rules = {
        "PAYOUT_NOT_LOGGED": is_payout & ~is_logged,
        "PAYOUT_LOGGED_AGAIN": is_payout & is_stored & (F.col("log_rows") > 1),
        "PAYOUT_NOTE_DIFFERS": is_payout & is_stored & is_logged & ~same_note,
        "RECORD_MISSING": ~is_stored,
        "STATUS_DIFFERS": ~is_payout & is_stored & is_logged & ~F.col("last.new_status").eqNullSafe(F.col("value")),
        "CHAIN_BROKEN": ~is_payout & F.col("broken"),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return stored.join(logged, key, "full").select(
        F.explode(broken).alias("rule"), *key, F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows")
    ).distinct()


#: Tables whose status changes are logged: their name in the log, id, date from
#: which a record exists, and status column.
LOGGED_STATUSES = {
    "contracts": ("Contracts", "contract_id", "sign_date", "contract_status"),
    "claims": ("Claims", "claim_id", "filing_date", "claim_status"),
}


def _status_changes(audit_log: DataFrame, table: str) -> DataFrame:
    return audit_log.filter(
        (F.col("table_name") == table) & F.expr("action = 'UPDATE' AND old_status IS NOT NULL")
    ).select("record_id", "log_id", "old_status", F.to_date("changed_at").alias("changed_on"))


def status_on(audit_log: DataFrame, table: str, day: dt.date) -> DataFrame:
    """(record_id, status) at the end of `day` for records whose status changed
    later; all others still have the stored one."""
    later = _status_changes(audit_log, table).filter(F.col("changed_on") > F.lit(day))
    return later.groupBy("record_id").agg(F.min_by("old_status", "log_id").alias("status"))


def status_intervals(audit_log: DataFrame, table: str) -> DataFrame:
    """(record_id, status, since, until): the status at the end of each day from
    `since` (null: from the start) to the day before `until`, one row at most
    for a record and day. On days after the last `until` the stored status
    holds. Changes count in the order of the log, also where their stamps
    disagree with it."""
    earlier = Window.partitionBy("record_id").orderBy("log_id").rowsBetween(Window.unboundedPreceding, -1)
    return _status_changes(audit_log, table).withColumn("since", F.max("changed_on").over(earlier)).filter(
        "since IS NULL OR since < changed_on"
    ).select("record_id", F.col("old_status").alias("status"), "since", F.col("changed_on").alias("until"))


def claims_on_closed_contracts(p: Portfolio, first_day: dt.date = FIRST_LOGGED_DAY) -> DataFrame:
    """Claims filed from `first_day` on whose contract was no longer active at the
    end of the day before, with its status then and what was paid on them."""
    contracts = p.contracts.select("contract_id", "sign_date", "contract_status")
    claims = p.claims.filter(F.col("filing_date") >= F.lit(first_day)).select("claim_id", "contract_id", "filing_date")
    claims = claims.join(contracts, "contract_id").filter("filing_date > sign_date")
    then = status_intervals(p.audit_log, "Contracts").withColumnRenamed("record_id", "contract_id").alias("then")
    late = claims.alias("c").join(then, F.expr(
        "c.contract_id = then.contract_id AND (since IS NULL OR since < filing_date) AND until >= filing_date"
    ), "left").select(
        "claim_id", "c.contract_id", "filing_date", F.coalesce("then.status", "contract_status").alias("contract_status")
    ).filter("contract_status != 'active'")
    paid = p.payouts.join(late.select("claim_id"), "claim_id", "left_semi").groupBy("claim_id").agg(F.sum("amount").alias("paid"))
    return late.join(paid, "claim_id", "left").select(
        "claim_id", "contract_id", "filing_date", "contract_status",
        F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid_out"),
    )

"""Jobs that set the stored portfolio right or bring back an earlier one.

Each writes the tables it changes into a folder of its own, the completion marker
last; `stored_portfolio` lays them over the tables the job started from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.model import OPEN_CLAIM_STATUSES, SCHEMAS, TABLE_ORDER, Context, Portfolio
from travel_cover.operators import analytics, history, identity
from travel_cover.operators import lifecycle as L
from travel_cover.operators.requests import intake, normalize_requests
from travel_cover.operators.versions import compare_portfolios
from travel_cover.plans import request_jobs
from travel_cover.plans.lifecycle_run import apply_requests, write_lifecycle_version
from travel_cover.session import cut_lineage
from travel_cover.sources.tables import HIGHEST_IDS, load_portfolio, mark_complete, write_and_read, write_table

CHANGING_TABLES = [name for name in TABLE_ORDER if name not in ("regions", "plans", "claim_types")]
RESTORED_BY_DAY = {"assessments": "assessment_date", "payouts": "payout_date", "audit_log": "changed_at"}


def merge_duplicate_customers(p: Portfolio, folder: str) -> DataFrame:
    """Keeps one record of every person enrolled more than once, the one with the
    smallest id, and moves the contracts of the others to it. Returns each
    customer of such a group with the kept id, the group's size and the
    contracts held before."""
    merged = cut_lineage(identity.duplicate_groups(p))
    held = L.named(p.contracts.select("customer_id"), merged, "customer_id").groupBy("customer_id").count()
    result = write_and_read(merged.join(held, "customer_id", "left").select(
        "customer_id", "kept_customer_id", "group_size", F.coalesce("count", F.lit(0)).alias("contracts")
    ), folder, "decisions")
    gone = merged.filter("customer_id != kept_customer_id").select("customer_id", "kept_customer_id")
    write_table(p.customers.join(gone, "customer_id", "left_anti"), folder, "customers")
    moved = p.contracts.join(gone, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_customer_id", "customer_id")
    )
    write_table(moved.select(*SCHEMAS["contracts"].fieldNames()), folder, "contracts")
    write_table(L.keep_highest_ids(p, p).highest_ids, folder, HIGHEST_IDS)
    mark_complete(p.customers.sparkSession, folder)
    return result


def replay_requests(p: Portfolio, commands: DataFrame, folder: str, ctx: Context = Context()) -> DataFrame:
    """Removes the customers whose national id an enrollment request names again,
    with all they hold, then applies every request to what is left. Removed ids
    are not issued again. Returns what changed in each table, counted in the
    stored version."""
    cleared = f"{folder}/cleared"
    checked = cut_lineage(intake(normalize_requests(commands)))
    enrolled = checked.filter("status = 'usable' AND kind = 'enroll'")
    request_jobs.purge_customers(p, enrolled.select("national_id"), cleared)
    run = apply_requests(request_jobs.stored_portfolio(p, cleared), checked, ctx)
    write_lifecycle_version(run, folder)
    return compare_portfolios(p, load_portfolio(commands.sparkSession, folder), *CHANGING_TABLES)


def restore_past_portfolio(p: Portfolio, day: dt.date, folder: str) -> DataFrame:
    """Stores all ten tables as they stood at the end of `day`, going by the
    dates of rows and the logged status changes; tables without dates stay as
    they are. Returns each restored contract and claim with its status then and
    now."""
    parts = []
    for name, (table, key, since, status) in history.LOGGED_STATUSES.items():
        rows = p.table(name).filter(F.col(since) <= F.lit(day)).withColumn("stored_status", F.col(status))
        later = history.status_on(p.audit_log, table, day).withColumnRenamed("record_id", key)
        rows = rows.join(later, key, "left").withColumn(status, F.coalesce("status", status))
        written = write_and_read(rows.select(*SCHEMAS[name].fieldNames(), "stored_status"), folder, name)
        parts.append(written.select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.col(status).alias("status"), "stored_status"
        ))
    for name in TABLE_ORDER:
        if name not in history.LOGGED_STATUSES:
            dated = RESTORED_BY_DAY.get(name)
            rows = p.table(name)
            write_table(rows.filter(F.to_date(dated) <= F.lit(day)) if dated else rows, folder, name)
    mark_complete(p.customers.sparkSession, folder)
    return parts[0].unionByName(parts[1])


def catch_up_portfolio(p: Portfolio, folder: str, ctx: Context = Context()) -> DataFrame:
    """Brings statuses up to `ctx.as_of`: trips follow their dates, active
    contracts of ended trips close, open claims take the decision of their first
    assessment (an approval of nothing decides nothing), and approved claims
    without a payout are paid. Stores changed and new rows with their audit
    rows; returns one row per record with its old and new status. A second run
    finds nothing to do."""
    trips = analytics.stale_trip_statuses(p, ctx.as_of).select(
        "trip_id", F.col("trip_status").alias("old_status"), F.col("expected_status").alias("new_status")
    )
    ended = p.trips.select("trip_id", "trip_status").join(trips, "trip_id", "left").select(
        "trip_id", L.closed_contract_status(F.coalesce("new_status", "trip_status")).alias("new_status")
    ).filter("new_status IS NOT NULL")
    contracts = p.contracts.filter("contract_status = 'active'").join(ended, "trip_id").select(
        "contract_id", F.col("contract_status").alias("old_status"), "new_status"
    )
    decisions = p.assessments.groupBy("claim_id").agg(
        F.min_by(F.struct("result", "approved_amount"), "assessment_id").alias("first")
    ).select("claim_id", "first.*").filter("result != 'approved' OR approved_amount > 0")
    paid = p.payouts.select("claim_id").distinct().withColumn("is_paid", F.lit(True))
    settles = F.col("claim_status").isin(*OPEN_CLAIM_STATUSES)
    claims = p.claims.select("claim_id", "claim_status").join(decisions, "claim_id").join(paid, "claim_id", "left").select(
        "claim_id", F.col("claim_status").alias("old_status"),
        F.when(settles, F.col("result")).otherwise(F.col("claim_status")).alias("new_status"),
        F.when((F.col("result") == "approved") & F.col("is_paid").isNull(), F.col("approved_amount")).alias("due"),
    )
    due = F.when(F.col("new_status") == "approved", F.col("due"))
    claims = cut_lineage(claims.withColumn("due", due).filter("old_status != new_status OR due IS NOT NULL"))
    top = L.highest_ids(p, "payouts", "audit_log")
    payouts = L.with_new_ids(
        claims.filter("due IS NOT NULL").select(F.col("claim_id").alias("seq"), "claim_id", "due"), "payout_id", top["payouts"]
    ).select(
        "seq", "payout_id", "claim_id", F.col("due").alias("amount"), F.lit(ctx.as_of).alias("payout_date"),
        F.lit("bank_transfer").alias("payment_method"),
    )
    payouts = write_and_read(payouts, folder, "settlements")

    def changes(table: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "old_status", "new_status",
            F.lit(None).cast("decimal(10,2)").alias("amount"),
        )

    new = payouts.select(
        F.lit("payouts").alias("table_name"), F.col("payout_id").alias("record_id"), F.lit(None).cast("string").alias("old_status"),
        F.lit("created").alias("new_status"), "amount",
    )
    result = write_and_read(
        changes("trips", trips, "trip_id").unionByName(changes("contracts", contracts, "contract_id"))
        .unionByName(changes("claims", claims.filter("old_status != new_status"), "claim_id")).unionByName(new),
        folder, "decisions",
    )

    def changed(table: str, key: str) -> DataFrame:
        return result.filter(F.col("table_name") == table).select(F.col("record_id").alias(key), "old_status", "new_status")

    def updated(table: str, key: str, status: str) -> DataFrame:
        news = changed(table, key).select(key, F.col("new_status").alias(status))
        return p.table(table).drop(status).join(news, key)

    request_jobs.write_changes(
        folder,
        trips=updated("trips", "trip_id", "trip_status"),
        contracts=updated("contracts", "contract_id", "contract_status"),
        claims=updated("claims", "claim_id", "claim_status"),
        payouts=payouts,
        audit_log=L.numbered_audit(
            L.audit_contract_status(changed("contracts", "contract_id").withColumn("seq", F.col("contract_id")), ctx),
            L.audit_claim_status(changed("claims", "claim_id").withColumn("seq", F.col("claim_id")), ctx),
            L.audit_payouts(payouts, ctx), after=top["audit_log"],
        ),
    )
    return result

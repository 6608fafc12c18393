"""Jobs that decide requests of one kind and store what follows from them.

Each job writes into a folder of its own: its decisions, the refused requests
with their reasons, and per table either the rows that were added or changed
(`changes_<table>`) or, where rows were removed, the whole table that is left.
The completion marker comes last. History is never rewritten for additions;
`stored_portfolio` lays a job's changes over the tables it started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.model import SCHEMAS, Context, Portfolio
from travel_cover.operators import lifecycle as L
from travel_cover.operators.requests import intake, normalize_requests
from travel_cover.plans.lifecycle_run import overlay
from travel_cover.sources.tables import (
    HIGHEST_IDS, exists, is_complete, mark_complete, read_table, write_and_read, write_table,
)


def _write_decisions(result: DataFrame, folder: str) -> DataFrame:
    decisions = write_and_read(result, folder, "decisions")
    write_table(decisions.filter(F.col("outcome") == "rejected"), folder, "rejected_requests")
    return decisions


def write_changes(folder: str, **tables: DataFrame) -> None:
    """Write added and changed rows per table, then the completion marker."""
    for name, rows in tables.items():
        write_table(rows.select(*SCHEMAS[name].fieldNames()), folder, f"changes_{name}")
    mark_complete(rows.sparkSession, folder)


def stored_portfolio(p: Portfolio, folder: str) -> Portfolio:
    """The portfolio after the job that started from `p` and wrote `folder`."""
    spark = p.customers.sparkSession
    if not is_complete(spark, folder):
        raise ValueError(f"{folder} holds no complete job")
    changes = {
        name: read_table(spark, folder, name, f"changes_{name}").withColumn("version", F.lit(0))
        for name in SCHEMAS if exists(spark, folder, f"changes_{name}")
    }
    whole = {name: read_table(spark, folder, name) for name in SCHEMAS if exists(spark, folder, name)}
    if exists(spark, folder, HIGHEST_IDS):
        whole[HIGHEST_IDS] = spark.read.parquet(f"{folder}/{HIGHEST_IDS}.parquet")
    return overlay(p, changes).replace(**whole)


def intake_requests(commands: DataFrame, folder: str) -> DataFrame:
    """Writes every distinct request once with its normalised values, usable
    and rejected ones in folders of their own; returns status and reason."""
    checked = intake(normalize_requests(commands))
    path = f"{folder}/requests.parquet"
    checked.write.partitionBy("status").parquet(path)
    mark_complete(commands.sparkSession, folder)
    written = commands.sparkSession.read.schema(checked.schema).parquet(path)
    return written.select("seq", "kind", "status", "reason", "request_day")


def enroll_customers(p: Portfolio, requests: DataFrame, folder: str) -> DataFrame:
    """Stores accepted customers and refusals; returns the decisions."""
    outcome = L.enroll_customers(p, requests)
    decisions = _write_decisions(outcome.result, folder)
    write_changes(folder, customers=outcome.created)
    return decisions


def register_trips(p: Portfolio, requests: DataFrame, folder: str) -> DataFrame:
    """Stores accepted trips and refusals; returns the decisions."""
    outcome = L.register_trips(p, requests)
    decisions = _write_decisions(outcome.result, folder)
    write_changes(folder, trips=outcome.created)
    return decisions


def issue_contracts(p: Portfolio, requests: DataFrame, folder: str) -> DataFrame:
    """Stores issued contracts and refusals; returns the decisions."""
    outcome = L.issue_contracts(p, requests)
    decisions = _write_decisions(outcome.result, folder)
    write_changes(folder, contracts=outcome.created)
    return decisions


def book_trips(p: Portfolio, requests: DataFrame, folder: str) -> DataFrame:
    """Stores booked trips, their contracts and refusals; returns the
    decisions."""
    booking, contracts = L.book_trips(p, requests)
    decisions = _write_decisions(booking.result, folder)
    write_changes(folder, trips=booking.created, contracts=contracts.created)
    return decisions


def file_claims(p: Portfolio, requests: DataFrame, folder: str) -> DataFrame:
    """Stores the claims of admitted requests and returns them."""
    claims = write_and_read(L.file_claims(p, requests).created, folder, "filed")
    write_changes(folder, claims=claims)
    return claims


def assess_and_settle(
    p: Portfolio, requests: DataFrame, folder: str, ctx: Context = Context()
) -> tuple[DataFrame, DataFrame]:
    """Stores accepted assessments, the claim statuses and payouts that follow
    from them, refusals and audit rows; returns decisions and settlements."""
    top = L.highest_ids(p, "payouts", "audit_log")
    outcome = L.assess_claims(p, requests)
    decisions = _write_decisions(outcome.result, folder)
    settled = write_and_read(L.settle_claims(outcome.created, top["payouts"]), folder, "settlements")
    payouts = L.new_payouts(settled)
    statuses = settled.select("claim_id", F.col("new_status").alias("claim_status"))
    write_changes(
        folder,
        assessments=outcome.created,
        claims=p.claims.drop("claim_status").join(statuses, "claim_id"),
        payouts=payouts,
        audit_log=L.numbered_audit(
            L.audit_claim_status(settled, ctx), L.audit_payouts(payouts, ctx), after=top["audit_log"]
        ),
    )
    return decisions, settled


def apply_trip_status(p: Portfolio, requests: DataFrame, folder: str, ctx: Context = Context()) -> DataFrame:
    """Stores changed trips and contracts, refused updates and audit rows;
    returns the old and new statuses of every updated trip."""
    outcome = L.apply_trip_status(p, requests)
    result = write_and_read(outcome.result, folder, "decisions")
    write_table(L.trip_update_rejections(p, requests), folder, "rejected_requests")
    trips = result.select("trip_id", F.col("new_trip_status").alias("trip_status")).distinct()
    closed = result.filter("new_contract_status != old_contract_status").select(
        "contract_id", F.col("new_contract_status").alias("contract_status")
    ).distinct()
    write_changes(
        folder,
        trips=p.trips.drop("trip_status").join(trips, "trip_id"),
        contracts=p.contracts.drop("contract_status").join(closed, "contract_id"),
        audit_log=L.numbered_audit(L.audit_contract_status(outcome.created, ctx), after=L.highest_id(p, "audit_log")),
    )
    return result


def _write_reduced(before: Portfolio, after: Portfolio, folder: str, *names: str) -> None:
    """Write the tables that lost rows and the ids issued so far."""
    for name in names:
        write_table(after.table(name), folder, name)
    write_table(L.keep_highest_ids(before, after).highest_ids, folder, HIGHEST_IDS)
    mark_complete(before.customers.sparkSession, folder)


def delete_trips(p: Portfolio, trip_ids: DataFrame, folder: str, enforce_keys: bool = True) -> DataFrame:
    """Stores the trips that are left; returns what happened to each id."""
    outcome = L.delete_trips(p, trip_ids, enforce_keys)
    decisions = write_and_read(outcome.result, folder, "decisions")
    _write_reduced(p, p.replace(trips=outcome.created), folder, "trips")
    return decisions


def purge_customers(p: Portfolio, national_ids: DataFrame, folder: str) -> DataFrame:
    """Stores the tables without the purged customers and what they held;
    returns row counts per table."""
    counts, reduced = L.purge_customers(p, national_ids)
    counts = write_and_read(counts, folder, "decisions")
    _write_reduced(p, reduced, folder, "customers", "contracts", "claims", "assessments", "payouts")
    return counts

"""The end-to-end lifecycle job over a mixed table of requests.

The result equals applying the requests one at a time in seq order, each
seeing every earlier effect. The kinds depend on each other without a cycle,
so the job runs fixed phases and compares seq between them:

1. enrollments (customers), trips and the trip part of bookings;
2. the trip-status timeline: which updates are accepted, each trip's status
   just before any seq, and its final status;
3. contracts and the contract part of bookings, each seeing its trip's
   status as of its own seq and rows created before it;
4. closures: a contract closes at the first move of its trip from open to
   closed that follows its signing;
5. claims, admitted only while their contract is active at their seq;
6. assessments and their settlement.

Stored tables are reduced to the rows that requests name before anything
joins them. Each phase's decisions are written as an intermediate table, so a
lost executor recomputes one phase and not the whole job, and the plan stays
small. The version written by `write_lifecycle_version` holds the updated
tables, the refused requests and the new audit rows, with its completion
marker written last.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_cover.functions.scan import carry_forward
from travel_cover.model import FIRST_COLUMN, OPEN_CLAIM_STATUSES, OPEN_TRIP_STATUSES, Context, Portfolio
from travel_cover.operators import lifecycle as L
from travel_cover.operators.requests import intake, normalize_requests
from travel_cover.session import cut_lineage
from travel_cover.sources.tables import HIGHEST_IDS, load_portfolio, mark_complete, write_and_read, write_table


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


@dataclasses.dataclass(frozen=True)
class LifecycleRun:
    """Per-request outcomes, the updated portfolio, refusals and new audit rows."""

    outcomes: DataFrame
    portfolio: Portfolio
    rejected: DataFrame
    audit: DataFrame
    changes: dict[str, DataFrame] = dataclasses.field(default_factory=dict)


def _known_before(created: str, inclusive: bool = False) -> Column:
    """A row exists for a request when it is stored (no creation seq) or was
    created by an earlier request."""
    made = F.col(created)
    before = made <= F.col("seq") if inclusive else made < F.col("seq")
    return F.col("_exists") & (made.isNull() | before)


def run_lifecycle(p: Portfolio, commands: DataFrame, ctx: Context = Context()) -> LifecycleRun:
    return apply_requests(p, cut_lineage(intake(normalize_requests(commands))), ctx)


def apply_requests(p: Portfolio, checked: DataFrame, ctx: Context = Context()) -> LifecycleRun:
    """`run_lifecycle` for requests that went through intake and are written."""
    usable = checked.filter(F.col("status") == "usable").drop("status", "reason")

    def kind(k: str) -> DataFrame:
        return usable.filter(F.col("kind") == k)

    top = L.highest_ids(p)

    # Phase 1: customers and trips ------------------------------------------------
    enrolled = L.enroll_customers(p, kind("enroll"), top["customers"])
    new_customers = enrolled.created

    regions = p.regions.select("region_id", "premium_multiplier", F.lit(True).alias("_region_found"))
    trip_rows = (
        kind("trip").drop("trip_id").withColumn("_booking", F.lit(False))
        .unionByName(kind("booking").drop("trip_id").withColumn("_booking", F.lit(True)))
        .join(regions, "region_id", "left")
    )
    trip_reason = F.when(F.col("_booking") & ~_flag(F.col("confirmed")), F.lit("NOT_CONFIRMED")).otherwise(
        L.trip_reason(F.col("_region_found"))
    )
    trip_rows = trip_rows.withColumn("_trip_reason", trip_reason)
    new_trips = cut_lineage(
        L.with_new_ids(trip_rows.filter(F.col("_trip_reason").isNull()), "trip_id", top["trips"])
    )

    # Phase 2: trip-status timeline -----------------------------------------------
    of_trips = usable.filter(F.col("kind").isin("contract", "trip_status"))
    trips_all = L.named(p.trips, of_trips, "trip_id").select(
        "trip_id", "destination", "region_id", "departure_date", "return_date", "num_travelers",
        F.col("trip_status").alias("base_status"), F.lit(None).cast("long").alias("_created"),
    ).unionByName(
        new_trips.select(
            "trip_id", "destination", "region_id", "departure_date", "return_date", "num_travelers",
            F.lit("upcoming").alias("base_status"), F.col("seq").alias("_created"),
        )
    ).withColumn("_exists", F.lit(True))
    updates = kind("trip_status").select("seq", "trip_id", "trip_status").join(
        trips_all.select("trip_id", "_created", "_exists"), "trip_id", "left"
    )
    updates = L.decide_trip_updates(updates.withColumn("_trip_found", _flag(_known_before("_created"))))
    updates = cut_lineage(updates.select("seq", "trip_id", "trip_status", "reason"))
    accepted_updates = updates.filter(F.col("reason").isNull()).select("seq", "trip_id", "trip_status")

    # Phase 3: contracts and bookings' contracts ----------------------------------
    requested = kind("contract").select("seq", "request_day", "customer_id", "trip_id", "plan_id").unionByName(
        new_trips.filter(F.col("_booking")).select("seq", "request_day", "customer_id", "trip_id", "plan_id")
    )
    timeline = accepted_updates.select("trip_id", "seq", F.col("trip_status").alias("_update")).unionByName(
        requested.select("trip_id", "seq", F.lit(None).cast("string").alias("_update"))
    )
    status_before = carry_forward(timeline, "trip_id", "seq", "_update", "_status_before").filter(
        F.col("_update").isNull()
    ).select("seq", "_status_before")
    customers_all = L.named(p.customers, requested, "customer_id").select("customer_id", F.lit(None).cast("long").alias("_created")).unionByName(
        new_customers.select("customer_id", F.col("seq").alias("_created"))
    ).withColumn("_exists", F.lit(True))
    cust = requested.select("seq", "customer_id").join(customers_all, "customer_id", "left")
    cust = cust.groupBy("seq").agg(F.max(_flag(_known_before("_created"))).alias("_customer_found"))
    plans = p.plans.select("plan_id", "is_active", "base_premium_per_person_per_day", F.lit(True).alias("_plan_found"))
    insured = L.named(p.contracts.select("trip_id"), requested, "trip_id").distinct().withColumn("_insured", F.lit(True))
    resolved = (
        requested.join(trips_all.drop("destination"), "trip_id", "left")
        .withColumn("_trip_found", _flag(_known_before("_created", inclusive=True)))
        .join(status_before, "seq", "left")
        .withColumn("trip_status", F.coalesce("_status_before", "base_status"))
        .join(regions.drop("_region_found"), "region_id", "left")
        .join(plans, "plan_id", "left")
        .join(insured, "trip_id", "left")
        .join(cust, "seq", "left")
    )
    decided_contracts = L.decide_contracts(resolved)
    contracts_out = L.contract_outcome(decided_contracts, top["contracts"])
    contract_results = contracts_out.result
    new_contracts = contracts_out.created

    # Phase 4: closures -----------------------------------------------------------
    base_open = F.col("base_status").isin(*OPEN_TRIP_STATUSES)
    # Of the stored contracts only those whose trip moves or that a claim names matter.
    moved = accepted_updates.select("trip_id").distinct().withColumn("_moved", F.lit(True))
    claimed = kind("claim").select("contract_id").distinct().withColumn("_claimed", F.lit(True))
    stored_contracts = p.contracts.join(moved, "trip_id", "left").join(claimed, "contract_id", "left").filter(
        "_moved OR _claimed"
    ).select(
        "contract_id", "trip_id", "plan_id", F.col("contract_status").alias("_status"),
        F.lit(None).cast("long").alias("_created"),
    )
    contracts_all = stored_contracts.unionByName(
        new_contracts.select("contract_id", "trip_id", "plan_id", F.lit("active").alias("_status"),
                             F.col("seq").alias("_created"))
    )
    first_open = accepted_updates.filter(F.col("trip_status").isin(*OPEN_TRIP_STATUSES)).groupBy("trip_id").agg(
        F.min("seq").alias("_first_open")
    )
    trip_base = trips_all.select("trip_id", "base_status")
    closed_updates = accepted_updates.filter(~F.col("trip_status").isin(*OPEN_TRIP_STATUSES))
    # The first closing move after signing: for a contract signed in this run
    # the trip was upcoming then, so it is the first closed update after it;
    # for a stored contract it depends on the trip's stored status.
    start = (
        contracts_all.filter(F.col("_status") == "active")
        .join(trip_base, "trip_id", "left")
        .join(first_open, "trip_id", "left")
        .select(
            "contract_id", "trip_id",
            F.when(F.col("_created").isNotNull(), F.col("_created"))
            .when(_flag(base_open), F.lit(-(2**62)).cast("long"))
            .otherwise(F.col("_first_open")).alias("_after"),
        )
    )
    closings = (
        closed_updates.join(start, "trip_id")
        .filter(F.col("_after").isNotNull() & (F.col("seq") > F.col("_after")))
        .groupBy("contract_id")
        .agg(F.min("seq").alias("_close_seq"), F.min_by("trip_status", "seq").alias("_close_status"))
        .withColumn("_closed_status", L.closed_contract_status(F.col("_close_status")))
    )
    contract_state = cut_lineage(
        contracts_all.join(closings.select("contract_id", "_close_seq", "_closed_status"), "contract_id", "left")
    )
    contract_changes = contract_state.filter(F.col("_close_seq").isNotNull()).select(
        F.col("_close_seq").alias("seq"), "contract_id", F.col("_status").alias("old_status"),
        F.col("_closed_status").alias("new_status"),
    )

    # Phase 5: claims -------------------------------------------------------------
    quota = p.plans.select("plan_id", F.col("max_claims_per_year").alias("quota"))
    cstate = contract_state.select("contract_id", "plan_id", "_status", "_created", "_close_seq").withColumn(
        "_exists", F.lit(True)
    )
    claim_rows = kind("claim").select(
        "seq", "contract_id", "claim_type_id", F.col("request_day").alias("filing_date"), "incident_description"
    ).join(cstate, "contract_id", "left")
    active_now = (
        ((F.col("_status") == "active") | F.col("_created").isNotNull())
        & (F.col("_close_seq").isNull() | (F.col("_close_seq") > F.col("seq")))
    )
    types = p.claim_types.select("claim_type_id", F.lit(True).alias("_type_found")).distinct()
    claim_rows = (
        claim_rows.withColumn("_contract_found", _flag(_known_before("_created")))
        .withColumn("_contract_active", _flag(active_now))
        .join(quota, "plan_id", "left")
        .join(types, "claim_type_id", "left")
    )
    claims_out = L.claim_outcome(L.decide_claims(L.with_stored_claims(claim_rows, p.claims)), top["claims"])
    claim_results = claims_out.result
    new_claims = claims_out.created

    # Phase 6: assessments and settlement -----------------------------------------
    claims_all = (
        L.named(p.claims, kind("assess"), "claim_id").select("claim_id", F.col("claim_status").alias("old_status"), F.lit(None).cast("long").alias("_created"))
        .join(L.decided_claims(p, kind("assess")), "claim_id", "left")
        .unionByName(
            new_claims.select("claim_id", F.col("claim_status").alias("old_status"), F.col("seq").alias("_created"),
                              F.lit(None).cast("boolean").alias("_has_decision"))
        )
        .withColumn("_exists", F.lit(True))
    )
    assess_rows = kind("assess").select(
        "seq", "claim_id", "result", "approved_amount", "assessor_note", "request_day"
    ).join(claims_all, "claim_id", "left")
    assess_rows = assess_rows.withColumn("_claim_found", _flag(_known_before("_created"))).withColumn(
        "_claim_open", _flag(F.col("old_status").isin(*OPEN_CLAIM_STATUSES) & ~_flag(F.col("_has_decision")))
    )
    assess_out = L.assessment_outcome(L.decide_assessments(assess_rows), top["assessments"])
    assess_results = assess_out.result
    new_assessments = assess_out.created
    settled = cut_lineage(L.settle_claims(new_assessments, top["payouts"]))
    payouts = L.new_payouts(settled)

    # Outcomes ----------------------------------------------------------------------
    booking_contracts = contract_results.select(
        "seq", F.col("contract_id").alias("_booked"), F.col("reason").alias("_contract_reason")
    )
    per_kind = (
        enrolled.result.select("seq", F.col("customer_id").alias("new_id"), "reason")
        .unionByName(
            trip_rows.select("seq", "_booking", "_trip_reason")
            .join(new_trips.select("seq", "trip_id"), "seq", "left")
            .join(booking_contracts, "seq", "left")
            .select(
                "seq",
                F.when(F.col("_booking"), F.col("_booked")).otherwise(F.col("trip_id")).alias("new_id"),
                F.when(F.col("_booking"), F.coalesce("_trip_reason", "_contract_reason"))
                .otherwise(F.col("_trip_reason")).alias("reason"),
            )
        )
        .unionByName(
            contract_results.join(kind("contract").select("seq"), "seq", "left_semi").select(
                "seq", F.col("contract_id").alias("new_id"), "reason"
            )
        )
        .unionByName(
            claim_results.join(new_claims.select("seq", "claim_id"), "seq", "left").select(
                "seq", F.col("claim_id").alias("new_id"), "reason"
            )
        )
        .unionByName(assess_results.select("seq", F.col("assessment_id").alias("new_id"), "reason"))
        .unionByName(updates.select("seq", F.lit(None).cast("long").alias("new_id"), "reason"))
    )
    outcomes = checked.select("seq", "kind", F.col("reason").alias("_intake_reason")).join(per_kind, "seq", "left")
    reason = F.coalesce("_intake_reason", "reason")
    outcomes = outcomes.select(
        "seq", "kind",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("new_id")).alias("new_id"),
    )

    # Updated portfolio -----------------------------------------------------------
    final_trip = accepted_updates.groupBy("trip_id").agg(F.max_by("trip_status", "seq").alias("_final"))
    trip_cols = p.trips.columns
    trips = (
        p.trips.unionByName(new_trips.select(*[c if c != "trip_status" else F.lit("upcoming").alias(c) for c in trip_cols]))
        .join(final_trip, "trip_id", "left")
        .withColumn("trip_status", F.coalesce("_final", "trip_status"))
        .select(*trip_cols)
    )
    closed = contract_state.filter(F.col("_close_seq").isNotNull()).select("contract_id", "_closed_status").distinct()
    contracts = (
        p.contracts.unionByName(new_contracts.select(*p.contracts.columns))
        .join(closed, "contract_id", "left")
        .withColumn("contract_status", F.coalesce("_closed_status", "contract_status"))
        .select(*p.contracts.columns)
    )
    decided_claims = settled.select("claim_id", F.col("new_status").alias("_settled"))
    claims = (
        p.claims.unionByName(new_claims.select(*p.claims.columns))
        .join(decided_claims, "claim_id", "left")
        .withColumn("claim_status", F.coalesce("_settled", "claim_status"))
        .select(*p.claims.columns)
    )
    audit_new = L.numbered_audit(
        L.audit_contract_status(contract_changes, ctx), L.audit_claim_status(settled, ctx),
        L.audit_payouts(payouts, ctx), after=top["audit_log"],
    )
    portfolio = p.replace(
        customers=p.customers.unionByName(new_customers.select(*p.customers.columns)),
        trips=trips,
        contracts=contracts,
        claims=claims,
        assessments=p.assessments.unionByName(new_assessments.select(*p.assessments.columns)),
        payouts=p.payouts.unionByName(payouts.select(*p.payouts.columns)),
        audit_log=p.audit_log.unionByName(audit_new),
    )
    rejected = outcomes.filter(F.col("outcome") == "rejected").select("seq", "kind", "reason")

    def touched(table: DataFrame, key: str, *ids: DataFrame) -> DataFrame:
        keys = reduce(DataFrame.unionByName, [i.select(F.col(i.columns[0]).alias(key)) for i in ids]).distinct()
        return table.join(keys, key, "left_semi")

    changes = {
        "customers": new_customers.select(*p.customers.columns),
        "trips": touched(trips, "trip_id", final_trip.select("trip_id"), new_trips.select("trip_id")),
        "contracts": touched(contracts, "contract_id", closed.select("contract_id"),
                             new_contracts.select("contract_id")),
        "claims": touched(claims, "claim_id", decided_claims.select("claim_id"), new_claims.select("claim_id")),
        "assessments": new_assessments.select(*p.assessments.columns),
        "payouts": payouts.select(*p.payouts.columns),
        "audit_log": audit_new,
    }
    return LifecycleRun(outcomes, portfolio, rejected, audit_new, changes)


def overlay(p: Portfolio, changes: dict[str, DataFrame]) -> Portfolio:
    """The portfolio with changed rows replaced and new rows added; each
    change frame carries a `version` column and the highest version of an
    id wins."""
    tables = {}
    for name, base in p.tables().items():
        delta = changes.get(name)
        if delta is None:
            tables[name] = base
            continue
        ident = FIRST_COLUMN[name]
        latest = delta.groupBy(ident).agg(F.max_by(F.struct(*base.columns), "version").alias("_row")).select("_row.*")
        tables[name] = base.join(latest.select(ident), ident, "left_anti").unionByName(latest.select(*base.columns))
    return p.replace(**tables)


def write_lifecycle_version(run: LifecycleRun, folder: str) -> DataFrame:
    """Write the updated tables, which `load_portfolio` reads, with the
    outcomes and refusals as one version under `folder`, the completion
    marker last. Returns the outcomes as written."""
    outcomes = write_and_read(run.outcomes, folder, "request_outcomes")
    tables = run.portfolio.tables() | {
        "rejected_requests": outcomes.filter(F.col("outcome") == "rejected").select("seq", "kind", "reason")
    }
    spark = outcomes.sparkSession
    for name, rows in tables.items():
        write_table(rows, folder, name)
    if run.portfolio.highest_ids is not None:
        stored = load_portfolio(spark, folder).replace(highest_ids=run.portfolio.highest_ids)
        write_table(L.keep_highest_ids(stored, stored).highest_ids, folder, HIGHEST_IDS)
    mark_complete(spark, folder)
    return outcomes

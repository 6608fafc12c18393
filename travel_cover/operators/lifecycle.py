"""Lifecycle rules applied to whole tables of requests.

Each rule takes requests in arrival order (`seq`) and must give the same
answer as applying them one at a time. Requests of one kind interact only
through a key (a national id, a trip, a contract-year's quota, a claim), so
every rule is split in two steps:

1. resolve: look up what each request refers to (plain joins against the
   stored portfolio, or against a state that also holds rows created earlier
   in the same batch, see `travel_cover.plans.lifecycle_run`);
2. decide: apply the reason chain (the decision frame is written once to
   the checkpoint folder, since the per-request rows, the new rows and
   their ids all read it). Order-independent checks come first;
   then, per key, the earliest request that passes every check wins, found
   with a `min(seq)` aggregate. A rejected request never takes a slot, a
   trip or a claim.

The yearly claim quota needs the k-th earliest valid request of a
contract-year, with k the slots left. It is found in two window passes,
first per (key, salt) and then over the at most k x salts survivors, so one
group contract with a third of all requests is spread over many tasks.

New ids continue after the highest id ever issued, in seq order, through a
distributed rank over blocks of consecutive seqs.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travel_cover.functions.ranking import global_position, rank_by_long
from travel_cover.functions.text import code_points, key_fold, strip_ws
from travel_cover.model import FIRST_COLUMN, OPEN_CLAIM_STATUSES, OPEN_TRIP_STATUSES, RESULTS, SCHEMAS, TRIP_STATUSES, Context, Portfolio
from travel_cover.operators.pricing import exact_premium, premium_columns
from travel_cover.session import cut_lineage

SALTS = 256


@dataclasses.dataclass(frozen=True)
class Outcome:
    """Per-request decisions and the rows they add to a table."""

    result: DataFrame
    created: DataFrame | None = None


def highest_ids(p: Portfolio, *names: str) -> dict[str, int]:
    """The highest id each of the tables `names` (all, if none is given) has
    issued, removed rows included, in one job; 0 for an empty table."""
    parts = [
        p.table(name).agg(F.max(FIRST_COLUMN[name]).cast("long").alias("highest_id"))
        .select(F.lit(name).alias("table_name"), "highest_id")
        for name in names or FIRST_COLUMN
    ]
    if p.highest_ids is not None:
        parts.append(p.highest_ids.select("table_name", "highest_id"))
    top = {name: 0 for name in names or FIRST_COLUMN}
    for row in reduce(DataFrame.unionByName, parts).collect():
        if row.table_name in top:
            top[row.table_name] = max(top[row.table_name], row.highest_id or 0)
    return top


def highest_id(p: Portfolio, name: str) -> int:
    return highest_ids(p, name)[name]


def keep_highest_ids(before: Portfolio, after: Portfolio) -> Portfolio:
    """`after`, which lost rows of `before`, with the ids issued so far."""
    spark = before.customers.sparkSession
    kept = spark.createDataFrame(list(highest_ids(before).items()), "table_name string, highest_id long")
    return after.replace(highest_ids=kept)


def named(table: DataFrame, requests: DataFrame, *key: str) -> DataFrame:
    """The rows of a stored table whose key some request names. Every rule
    reduces history this way before it joins or groups it, so a small batch
    of requests shuffles a small part of it."""
    return table.join(requests.select(*key), list(key), "left_semi")


def with_new_ids(accepted: DataFrame, id_col: str, after: int) -> DataFrame:
    """Number accepted rows after `after`, increasing with seq."""
    return rank_by_long(accepted, "seq", id_col, base=after)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _outcome(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def first_valid_seq(rows: DataFrame, key: list[str], valid: Column, name: str) -> DataFrame:
    """Per key: the smallest seq among rows passing `valid`."""
    return rows.filter(valid).groupBy(*key).agg(F.min("seq").alias(name))


def kth_valid_seq(rows: DataFrame, key: list[str], k: str, name: str) -> DataFrame:
    """Per key: the k-th smallest seq among `rows` (k from column `k`, same
    within a key), null when the key has fewer than k rows."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("seq"), F.lit(SALTS)))
    w1 = Window.partitionBy(*key, "_salt").orderBy("seq")
    survivors = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= F.col(k))
    w2 = Window.partitionBy(*key).orderBy("seq")
    ranked = survivors.withColumn("_r2", F.row_number().over(w2))
    return ranked.filter(F.col("_r2") == F.col(k)).select(*key, F.col("seq").alias(name))


# Customers -------------------------------------------------------------------

def enroll_customers(p: Portfolio, requests: DataFrame, after: int | None = None) -> Outcome:
    """Adds customers; a national id equal (ignoring case, accents and
    trailing blanks) to a stored one or an earlier accepted one is refused."""
    too_long = (
        (code_points(F.col("full_name")) > 100)
        | (code_points(F.col("email")) > 100)
        | (code_points(F.col("national_id")) > 20)
        | (code_points(F.col("phone")) > 15)
    )
    rows = requests.drop("customer_id").withColumn("_k", key_fold(F.col("national_id"))).withColumn(
        "_long", _flag(too_long)
    )
    stored = named(p.customers.select(key_fold(F.col("national_id")).alias("_k")), rows, "_k")
    stored = stored.distinct().withColumn("_stored", F.lit(True))
    rows = rows.join(stored, "_k", "left")
    first = first_valid_seq(rows, ["_k"], ~F.col("_long") & F.col("_stored").isNull(), "_first")
    rows = rows.join(first, "_k", "left")
    reason = (
        F.when(F.col("_long"), F.lit("TOO_LONG"))
        .when(_flag(F.col("_stored")) | (F.col("_first") < F.col("seq")), F.lit("DUPLICATE_NATIONAL_ID"))
    )
    decided = cut_lineage(rows.withColumn("reason", reason))
    after = highest_id(p, "customers") if after is None else after
    accepted = with_new_ids(decided.filter(F.col("reason").isNull()), "customer_id", after)
    result = decided.join(accepted.select("seq", "customer_id"), "seq", "left").select(
        "seq", "customer_id", _outcome(F.col("reason")).alias("outcome"), "reason"
    )
    created = accepted.select(
        "seq", "customer_id", "full_name", "date_of_birth", "national_id", "phone", "email", "address"
    )
    return Outcome(result, created)


# Trips -----------------------------------------------------------------------

def trip_reason(region_found: Column) -> Column:
    """The reason a trip request is refused, or null."""
    return (
        F.when(code_points(F.col("destination")) > 200, F.lit("TOO_LONG"))
        .when(~_flag(region_found), F.lit("REGION_NOT_FOUND"))
        .when(F.col("num_travelers") < 1, F.lit("TRAVELERS_BELOW_ONE"))
        .when(F.col("return_date") <= F.col("departure_date"), F.lit("RETURN_NOT_AFTER_DEPARTURE"))
    )


def _with_region(p: Portfolio, rows: DataFrame) -> DataFrame:
    regions = p.regions.select("region_id", F.col("premium_multiplier"), F.lit(True).alias("_region_found"))
    return rows.join(regions, "region_id", "left")


def register_trips(p: Portfolio, requests: DataFrame) -> Outcome:
    """Adds trips as upcoming after checking length, region, travelers and
    dates; past departures are allowed."""
    decided = cut_lineage(
        _with_region(p, requests.drop("trip_id")).withColumn("reason", trip_reason(F.col("_region_found")))
    )
    accepted = with_new_ids(decided.filter(F.col("reason").isNull()), "trip_id", highest_id(p, "trips"))
    result = decided.join(accepted.select("seq", "trip_id"), "seq", "left").select(
        "seq", "trip_id", _outcome(F.col("reason")).alias("outcome"), "reason"
    )
    created = accepted.select(
        "seq", "trip_id", "destination", "region_id", "departure_date", "return_date", "num_travelers",
        F.lit("upcoming").alias("trip_status"),
    )
    return Outcome(result, created)


# Contracts -------------------------------------------------------------------

def decide_contracts(resolved: DataFrame) -> DataFrame:
    """Reason chain of contract issuance over resolved requests.

    Needs: seq, request_day, customer_id, trip_id, plan_id, _plan_found,
    is_active, base_premium_per_person_per_day, _trip_found, trip_status,
    departure_date, return_date, num_travelers, premium_multiplier,
    _insured (a stored contract holds the trip), _customer_found.
    Adds premium, out_of_range and reason.
    """
    days = F.datediff("return_date", "departure_date")
    rounded = exact_premium(
        F.col("base_premium_per_person_per_day"), F.col("num_travelers"), days, F.col("premium_multiplier")
    )
    premium, over = premium_columns(rounded)
    rows = resolved.withColumn("premium", premium).withColumn("out_of_range", over)
    before_trip_claim = (
        F.when(~_flag(F.col("_plan_found")), F.lit("PLAN_NOT_FOUND"))
        .when(~_flag(F.col("is_active")), F.lit("PLAN_INACTIVE"))
        .when(~_flag(F.col("_trip_found")), F.lit("TRIP_NOT_FOUND"))
        .when(~_flag(F.col("trip_status") == "upcoming"), F.lit("TRIP_NOT_UPCOMING"))
        .when(F.col("departure_date") <= F.col("request_day"), F.lit("DEPARTURE_NOT_FUTURE"))
        .when(F.col("out_of_range"), F.lit("PREMIUM_OUT_OF_RANGE"))
        .when(F.col("premium").isNull(), F.lit("PREMIUM_UNAVAILABLE"))
        .when(F.col("premium") <= 0, F.lit("PREMIUM_NOT_POSITIVE"))
        .when(_flag(F.col("_insured")), F.lit("TRIP_ALREADY_INSURED"))
    )
    rows = rows.withColumn("_pre", before_trip_claim)
    winners = first_valid_seq(rows, ["trip_id"], F.col("_pre").isNull() & _flag(F.col("_customer_found")), "_winner")
    rows = rows.join(winners, "trip_id", "left")
    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_winner") < F.col("seq"), F.lit("TRIP_ALREADY_INSURED"))
        .when(~_flag(F.col("_customer_found")), F.lit("CUSTOMER_NOT_FOUND"))
    )
    return rows.withColumn("reason", reason).drop("_pre", "_winner")


def resolve_contracts(p: Portfolio, requests: DataFrame) -> DataFrame:
    """Contract requests with the stored plan, trip, region, existing
    contract and customer they refer to."""
    plans = p.plans.select("plan_id", "is_active", "base_premium_per_person_per_day", F.lit(True).alias("_plan_found"))
    trips = named(p.trips, requests, "trip_id").select(
        "trip_id", "trip_status", "departure_date", "return_date", "num_travelers", "region_id",
        F.lit(True).alias("_trip_found"),
    )
    insured = named(p.contracts.select("trip_id"), requests, "trip_id").distinct().withColumn("_insured", F.lit(True))
    customers = named(p.customers.select("customer_id"), requests, "customer_id").distinct().withColumn(
        "_customer_found", F.lit(True)
    )
    rows = (
        requests.select("seq", "request_day", "customer_id", "trip_id", "plan_id")
        .join(plans, "plan_id", "left")
        .join(trips, "trip_id", "left")
        .join(insured, "trip_id", "left")
        .join(customers, "customer_id", "left")
    )
    return _with_region(p, rows)


def contract_outcome(decided: DataFrame, after: int) -> Outcome:
    decided = cut_lineage(decided)
    accepted = with_new_ids(decided.filter(F.col("reason").isNull()), "contract_id", after)
    result = decided.join(accepted.select("seq", "contract_id"), "seq", "left").select(
        "seq",
        "contract_id",
        F.when(F.col("reason").isNull(), F.col("premium")).alias("total_premium"),
        F.when(F.col("reason").isNull(), F.col("request_day")).alias("sign_date"),
        _outcome(F.col("reason")).alias("outcome"),
        "reason",
    )
    created = accepted.select(
        "seq", "contract_id", "customer_id", "trip_id", "plan_id", F.col("request_day").alias("sign_date"),
        F.col("premium").alias("total_premium"), F.lit("active").alias("contract_status"),
    )
    return Outcome(result, created)


def issue_contracts(p: Portfolio, requests: DataFrame) -> Outcome:
    """Checks eligibility, prices the trip, and issues an active contract
    signed on the request day; one contract per trip."""
    decided = decide_contracts(resolve_contracts(p, requests))
    return contract_outcome(decided, highest_id(p, "contracts"))


# Claims ----------------------------------------------------------------------

def decide_claims(resolved: DataFrame) -> DataFrame:
    """Admission chain over resolved claim requests.

    Needs: seq, contract_id, claim_type_id, filing_date, _contract_found,
    _contract_active, quota (null: no limit), stored_count, _type_found.
    Adds reason.
    """
    pre = (
        F.when(~_flag(F.col("_contract_found")), F.lit("CONTRACT_NOT_FOUND"))
        .when(~_flag(F.col("_contract_active")), F.lit("CONTRACT_NOT_ACTIVE"))
    )
    rows = (
        resolved.withColumn("_pre", pre)
        .withColumn("filing_year", F.year("filing_date"))
        .withColumn("_left", F.col("quota") - F.coalesce(F.col("stored_count"), F.lit(0)))
    )
    valid = rows.filter(F.col("_pre").isNull() & _flag(F.col("_type_found")) & (F.col("_left") >= 1))
    cut = kth_valid_seq(valid.select("contract_id", "filing_year", "seq", "_left"), ["contract_id", "filing_year"], "_left", "_cut")
    rows = rows.join(cut, ["contract_id", "filing_year"], "left")
    reached = F.col("quota").isNotNull() & ((F.col("_left") <= 0) | _flag(F.col("_cut") < F.col("seq")))
    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(reached, F.lit("ANNUAL_LIMIT_REACHED"))
        .when(~_flag(F.col("_type_found")), F.lit("CLAIM_TYPE_NOT_FOUND"))
    )
    return rows.withColumn("reason", reason).drop("_pre", "_left", "_cut", "filing_year")


def with_stored_claims(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Claim requests with the number of claims of every status stored for
    their contract and calendar year."""
    rows = requests.withColumn("_year", F.year("filing_date"))
    filed = named(claims.select("contract_id", F.year("filing_date").alias("_year")), rows, "contract_id", "_year")
    counts = filed.groupBy("contract_id", "_year").agg(F.count(F.lit(1)).alias("stored_count"))
    return rows.join(counts, ["contract_id", "_year"], "left").drop("_year")


def resolve_claims(p: Portfolio, requests: DataFrame) -> DataFrame:
    """Claim requests with their stored contract, quota, type and the
    contract-year's stored claim count."""
    contracts = named(p.contracts, requests, "contract_id").select(
        "contract_id", "plan_id", (F.col("contract_status") == "active").alias("_contract_active"),
        F.lit(True).alias("_contract_found"),
    )
    plans = p.plans.select("plan_id", F.col("max_claims_per_year").alias("quota"))
    types = p.claim_types.select("claim_type_id", F.lit(True).alias("_type_found")).distinct()
    rows = (
        requests.select("seq", "contract_id", "claim_type_id", F.col("request_day").alias("filing_date"),
                        "incident_description")
        .join(contracts, "contract_id", "left")
        .join(plans, "plan_id", "left")
        .join(types, "claim_type_id", "left")
    )
    return with_stored_claims(rows, p.claims)


def admit_claims(p: Portfolio, requests: DataFrame) -> DataFrame:
    """Per claim request: admitted, or the first failed gate."""
    decided = decide_claims(resolve_claims(p, requests))
    return decided.select(
        "seq", "contract_id", "filing_date", F.col("reason").isNull().alias("admitted"), "reason"
    )


def claim_outcome(decided: DataFrame, after: int) -> Outcome:
    decided = cut_lineage(decided)
    admitted = with_new_ids(decided.filter(F.col("reason").isNull()), "claim_id", after)
    created = admitted.select(
        "seq", "claim_id", "contract_id", "claim_type_id", "filing_date", "incident_description",
        F.lit("under_review").alias("claim_status"),
    )
    result = decided.select(
        "seq", "contract_id", "filing_date", F.col("reason").isNull().alias("admitted"), "reason"
    )
    return Outcome(result, created)


def file_claims(p: Portfolio, requests: DataFrame) -> Outcome:
    """Stores admitted claims as under review, filed on the request day."""
    return claim_outcome(decide_claims(resolve_claims(p, requests)), highest_id(p, "claims"))


# Assessments and settlement --------------------------------------------------

def decide_assessments(resolved: DataFrame) -> DataFrame:
    """Decision chain over resolved assessment requests.

    Needs: seq, claim_id, result, approved_amount, request_day,
    _claim_found, _claim_open. Adds reason.
    """
    approve = F.col("result") == "approved"
    pre = (
        F.when(~_flag(F.col("result").isin(*RESULTS)), F.lit("INVALID_RESULT"))
        .when(~_flag(F.col("_claim_found")), F.lit("CLAIM_NOT_FOUND"))
        .when(~_flag(F.col("_claim_open")), F.lit("ALREADY_ASSESSED"))
    )
    amount = F.col("approved_amount")
    bad_amount = _flag(approve & (amount.isNull() | (amount < 0)))
    zero = _flag(approve & (amount == 0))
    rows = resolved.withColumn("_pre", pre).withColumn("_bad", bad_amount).withColumn("_zero", zero)
    winners = first_valid_seq(rows, ["claim_id"], F.col("_pre").isNull() & ~F.col("_bad") & ~F.col("_zero"), "_winner")
    rows = rows.join(winners, "claim_id", "left")
    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(F.col("_winner") < F.col("seq"), F.lit("ALREADY_ASSESSED"))
        .when(F.col("_bad"), F.lit("AMOUNT_INVALID"))
        .when(F.col("_zero"), F.lit("PAYOUT_NOT_POSITIVE"))
    )
    return rows.withColumn("reason", reason).drop("_pre", "_bad", "_zero", "_winner")


def decided_claims(p: Portfolio, requests: DataFrame) -> DataFrame:
    """Claims named by requests that have a stored assessment or payout."""
    decisions = p.assessments.select("claim_id").unionByName(p.payouts.select("claim_id"))
    return named(decisions, requests, "claim_id").distinct().withColumn("_has_decision", F.lit(True))


def resolve_assessments(p: Portfolio, requests: DataFrame) -> DataFrame:
    """Assessment requests with their stored claim: found, still open (open
    status and no stored assessment or payout), and its status."""
    claims = named(p.claims, requests, "claim_id").select("claim_id", F.col("claim_status").alias("old_status"), F.lit(True).alias("_claim_found"))
    rows = (
        requests.select("seq", "claim_id", "result", "approved_amount", "assessor_note", "request_day")
        .join(claims, "claim_id", "left")
        .join(decided_claims(p, requests), "claim_id", "left")
    )
    is_open = F.col("old_status").isin(*OPEN_CLAIM_STATUSES) & ~_flag(F.col("_has_decision"))
    return rows.withColumn("_claim_open", is_open).drop("_has_decision")


def assessment_outcome(decided: DataFrame, after: int) -> Outcome:
    decided = cut_lineage(decided)
    accepted = with_new_ids(decided.filter(F.col("reason").isNull()), "assessment_id", after)
    result = decided.join(accepted.select("seq", "assessment_id"), "seq", "left").select(
        "seq", "claim_id", "assessment_id", "result", "approved_amount",
        _outcome(F.col("reason")).alias("outcome"), "reason",
    )
    created = accepted.select(
        "seq", "assessment_id", "claim_id", F.col("request_day").alias("assessment_date"), "assessor_note",
        "result", "approved_amount", "old_status",
    )
    return Outcome(result, created)


def assess_claims(p: Portfolio, requests: DataFrame) -> Outcome:
    """Records one final decision per open claim, dated the request day."""
    decided = decide_assessments(resolve_assessments(p, requests))
    return assessment_outcome(decided, highest_id(p, "assessments"))


def settle_claims(new_assessments: DataFrame, payouts_after: int) -> DataFrame:
    """Applies accepted assessments: the claim takes the decision, and an
    approval is paid by bank transfer on the assessment day."""
    approvals = with_new_ids(
        new_assessments.filter(F.col("result") == "approved").select("seq", "approved_amount", "assessment_date"),
        "payout_id", payouts_after,
    )
    rows = new_assessments.join(approvals.select("seq", "payout_id"), "seq", "left")
    return rows.select(
        "seq",
        "claim_id",
        "old_status",
        F.col("result").alias("new_status"),
        "payout_id",
        F.when(F.col("payout_id").isNotNull(), F.col("approved_amount")).alias("payout_amount"),
        F.when(F.col("payout_id").isNotNull(), F.col("assessment_date")).alias("payout_date"),
    )


def new_payouts(settled: DataFrame) -> DataFrame:
    """Payout rows created by a settlement."""
    return settled.filter(F.col("payout_id").isNotNull()).select(
        "seq", "payout_id", "claim_id", F.col("payout_amount").alias("amount"), "payout_date",
        F.lit("bank_transfer").alias("payment_method"),
    )


# Trip status updates and closures -------------------------------------------

def decide_trip_updates(resolved: DataFrame) -> DataFrame:
    """Reason of each trip-status update. Needs seq, trip_id, trip_status,
    _trip_found. Adds reason."""
    reason = (
        F.when(~_flag(F.col("trip_status").isin(*TRIP_STATUSES)), F.lit("INVALID_STATUS"))
        .when(~_flag(F.col("_trip_found")), F.lit("TRIP_NOT_FOUND"))
    )
    return resolved.withColumn("reason", reason)


def first_closings(accepted: DataFrame, base: DataFrame) -> DataFrame:
    """Per trip: its final status and the first update that moves it from
    upcoming or ongoing to completed or cancelled.

    `accepted` holds (seq, trip_id, trip_status) of accepted updates; `base`
    holds (trip_id, base_status), the status before the first of them. If the
    base is open, the first closing update is the first closed one; if it is
    closed, it is the first closed update after the first reopening one.
    """
    is_open = F.col("trip_status").isin(*OPEN_TRIP_STATUSES)
    per_trip = accepted.groupBy("trip_id").agg(
        F.max_by("trip_status", "seq").alias("new_trip_status"),
        F.min(F.when(is_open, F.col("seq"))).alias("_first_open"),
    )
    per_trip = per_trip.join(base, "trip_id", "left")
    start = F.when(_flag(F.col("base_status").isin(*OPEN_TRIP_STATUSES)), F.lit(None).cast("long")).otherwise(
        F.col("_first_open")
    )
    eligible_after = per_trip.select("trip_id", start.alias("_after"),
                                     (F.col("base_status").isin(*OPEN_TRIP_STATUSES)).alias("_base_open"))
    closing = (
        accepted.filter(~is_open)
        .join(eligible_after, "trip_id")
        .filter(_flag(F.col("_base_open")) | (F.col("_after").isNotNull() & (F.col("seq") > F.col("_after"))))
        .groupBy("trip_id")
        .agg(F.min("seq").alias("closing_seq"), F.min_by("trip_status", "seq").alias("closing_status"))
    )
    return per_trip.select("trip_id", "new_trip_status").join(closing, "trip_id", "left")


def closed_contract_status(closing_status: Column) -> Column:
    return F.when(closing_status == "completed", F.lit("expired")).when(
        closing_status == "cancelled", F.lit("cancelled")
    )


def apply_trip_status(p: Portfolio, requests: DataFrame) -> Outcome:
    """Updates trip statuses; a trip's first move from upcoming or ongoing to
    completed or cancelled expires or cancels its active contract. The
    created frame holds the contract status changes (with the seq of the
    closing update) for the audit log."""
    stored = named(p.trips, requests, "trip_id")
    trips = stored.select("trip_id", F.lit(True).alias("_trip_found"))
    resolved = requests.select("seq", "trip_id", "trip_status").join(trips, "trip_id", "left")
    decided = decide_trip_updates(resolved)
    accepted = decided.filter(F.col("reason").isNull()).select("seq", "trip_id", "trip_status")
    base = stored.select("trip_id", F.col("trip_status").alias("base_status"))
    closings = first_closings(accepted, base)
    contracts = named(p.contracts, requests, "trip_id").select(
        "trip_id", "contract_id", F.col("contract_status").alias("old_contract_status")
    )
    rows = closings.join(base, "trip_id", "left").join(contracts, "trip_id", "left")
    closes = F.col("closing_seq").isNotNull() & (F.col("old_contract_status") == "active")
    new_status = F.when(_flag(closes), closed_contract_status(F.col("closing_status"))).otherwise(
        F.col("old_contract_status")
    )
    result = cut_lineage(rows.select(
        "trip_id",
        F.col("base_status").alias("old_trip_status"),
        "new_trip_status",
        "contract_id",
        "old_contract_status",
        new_status.alias("new_contract_status"),
        F.col("closing_seq"),
    ))
    changes = result.filter(F.col("new_contract_status") != F.col("old_contract_status")).select(
        F.col("closing_seq").alias("seq"), "contract_id", F.col("old_contract_status").alias("old_status"),
        F.col("new_contract_status").alias("new_status"),
    )
    return Outcome(result.drop("closing_seq"), changes)


def trip_update_rejections(p: Portfolio, requests: DataFrame) -> DataFrame:
    """Refused trip-status updates with their reason."""
    trips = named(p.trips, requests, "trip_id").select("trip_id", F.lit(True).alias("_trip_found"))
    decided = decide_trip_updates(requests.select("seq", "trip_id", "trip_status").join(trips, "trip_id", "left"))
    return decided.filter(F.col("reason").isNotNull()).select("seq", "trip_id", "trip_status", "reason")


# Audit rows ------------------------------------------------------------------

def _audit(rows: DataFrame, ctx: Context, table: str, action: str, record: Column, old: Column, new: Column,
           note: Column) -> DataFrame:
    return rows.select(
        "seq",
        F.lit(table).alias("table_name"),
        F.lit(action).alias("action"),
        record.cast("long").alias("record_id"),
        F.lit(ctx.actor).alias("db_user"),
        F.lit(ctx.now).cast("timestamp_ntz").alias("changed_at"),
        old.alias("old_status"),
        new.alias("new_status"),
        note.cast("string").alias("note"),
    )


def audit_contract_status(changes: DataFrame, ctx: Context) -> DataFrame:
    """One audit row per contract whose status changed."""
    changed = changes.filter(F.col("old_status") != F.col("new_status"))
    return _audit(changed, ctx, "Contracts", "UPDATE", F.col("contract_id"), F.col("old_status"),
                  F.col("new_status"), F.lit(None))


def audit_claim_status(settled: DataFrame, ctx: Context) -> DataFrame:
    """One audit row per claim whose status an accepted assessment changed."""
    changed = settled.filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
    return _audit(changed, ctx, "Claims", "UPDATE", F.col("claim_id"), F.col("old_status"),
                  F.col("new_status"), F.lit(None))


def audit_payouts(payouts: DataFrame, ctx: Context) -> DataFrame:
    """One audit row per new payout, noting the claim and the amount."""
    note = F.concat(F.lit("ClaimID="), F.col("claim_id").cast("string"), F.lit(" Amount="),
                    F.col("amount").cast("decimal(10,2)").cast("string"))
    return _audit(payouts, ctx, "Payouts", "INSERT", F.col("payout_id"), F.lit(None).cast("string"),
                  F.lit("created"), note)


def numbered_audit(*steps: DataFrame, after: int) -> DataFrame:
    """Audit rows of several steps as rows of the audit log: ids continue
    after `after`, ordered by seq, then step."""
    # One request yields at most one row per step, so seq * 4 + step is a
    # unique long in log order.
    rows = [rows.withColumn("_order", F.col("seq") * 4 + step) for step, rows in enumerate(steps)]
    numbered = rank_by_long(reduce(DataFrame.unionByName, rows), "_order", "log_id", base=after)
    return numbered.select(*SCHEMAS["audit_log"].fieldNames())


# Bookings --------------------------------------------------------------------

def book_trips(p: Portfolio, requests: DataFrame) -> tuple[Outcome, Outcome]:
    """Registers the trip, quotes it and issues the contract when confirmed.
    A declined booking stores nothing; a refused contract leaves its trip
    stored. Returns the booking outcome (with the new trips) and the
    contract outcome (with the new contracts)."""
    rows = _with_region(p, requests.drop("trip_id")).withColumn(
        "_trip_reason",
        F.when(~_flag(F.col("confirmed")), F.lit("NOT_CONFIRMED")).otherwise(trip_reason(F.col("_region_found"))),
    )
    trips = with_new_ids(rows.filter(F.col("_trip_reason").isNull()), "trip_id", highest_id(p, "trips"))
    plans = p.plans.select("plan_id", "is_active", "base_premium_per_person_per_day", F.lit(True).alias("_plan_found"))
    customers = named(p.customers.select("customer_id"), requests, "customer_id").distinct().withColumn(
        "_customer_found", F.lit(True)
    )
    resolved = (
        trips.select(
            "seq", "request_day", "customer_id", "trip_id", "plan_id", "departure_date", "return_date",
            "num_travelers", "premium_multiplier", F.lit(True).alias("_trip_found"),
            F.lit("upcoming").alias("trip_status"), F.lit(False).alias("_insured"),
        )
        .join(plans, "plan_id", "left")
        .join(customers, "customer_id", "left")
    )
    contracts = contract_outcome(decide_contracts(resolved), highest_id(p, "contracts"))
    decided = rows.select("seq", "_trip_reason").join(trips.select("seq", "trip_id"), "seq", "left").join(
        contracts.result.select("seq", "contract_id", "total_premium", F.col("reason").alias("_contract_reason")),
        "seq", "left",
    )
    reason = F.coalesce(F.col("_trip_reason"), F.col("_contract_reason"))
    result = decided.select(
        "seq", "trip_id", "contract_id", "total_premium", _outcome(reason).alias("outcome"), reason.alias("reason")
    )
    created_trips = trips.select(
        "seq", "trip_id", "destination", "region_id", "departure_date", "return_date", "num_travelers",
        F.lit("upcoming").alias("trip_status"),
    )
    return Outcome(result, created_trips), contracts


# Deletions -------------------------------------------------------------------

def delete_trips(p: Portfolio, trip_ids: DataFrame, enforce_keys: bool = True) -> Outcome:
    """Deletes trips by id. With enforce_keys an insured trip is kept and
    reported; otherwise its contract keeps pointing at the deleted id. The
    created frame is the reduced trips table."""
    ids = trip_ids.select("trip_id").filter(F.col("trip_id").isNotNull()).distinct()
    found = named(p.trips.select("trip_id"), ids, "trip_id").distinct().withColumn("_found", F.lit(True))
    insured = named(p.contracts.select("trip_id"), ids, "trip_id").distinct().withColumn("_insured", F.lit(True))
    rows = ids.join(found, "trip_id", "left").join(insured, "trip_id", "left")
    reason = F.when(~_flag(F.col("_found")), F.lit("TRIP_NOT_FOUND")).when(
        F.lit(enforce_keys) & _flag(F.col("_insured")), F.lit("TRIP_INSURED")
    )
    result = rows.select("trip_id", reason.isNull().alias("deleted"), reason.alias("reason"))
    gone = result.filter(F.col("deleted")).select("trip_id")
    return Outcome(result, p.trips.join(gone, "trip_id", "left_anti"))


def purge_customers(p: Portfolio, national_ids: DataFrame) -> tuple[DataFrame, Portfolio]:
    """Removes the customers with the given national ids (compared after
    stripping surrounding white space) with their contracts, claims,
    assessments and payouts; trips and audit rows stay, and ids of removed
    rows stay taken. Returns per-table counts and the reduced portfolio."""
    ids = cut_lineage(
        national_ids.select(strip_ws(F.col("national_id")).alias("_nid")).filter(F.col("_nid").isNotNull()).distinct()
    ).withColumn("_hit", F.lit(True))
    customers = p.customers.withColumn("_nid", strip_ws(F.col("national_id"))).join(ids, "_nid", "left").drop("_nid")

    def gone(rows: DataFrame, key: str) -> DataFrame:
        # Written once: the counts and every table further down read these keys.
        return cut_lineage(rows.filter(_flag(F.col("_hit"))).select(key).distinct()).withColumn("_hit", F.lit(True))

    gone_customers = gone(customers, "customer_id")
    contracts = p.contracts.join(gone_customers, "customer_id", "left")
    gone_contracts = gone(contracts, "contract_id")
    claims = p.claims.join(gone_contracts, "contract_id", "left")
    gone_claims = gone(claims, "claim_id")
    assessments = p.assessments.join(gone_claims, "claim_id", "left")
    payouts = p.payouts.join(gone_claims, "claim_id", "left")
    flagged = {
        "customers": customers, "contracts": contracts, "claims": claims,
        "assessments": assessments, "payouts": payouts,
    }
    reduced = p.replace(**{
        name: df.filter(~_flag(F.col("_hit"))).select(*p.table(name).columns) for name, df in flagged.items()
    })
    counts = None
    for name, df in flagged.items():
        part = df.agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if(_flag(F.col("_hit"))).alias("rows_removed")
        ).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_removed",
            (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"),
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts, keep_highest_ids(p, reduced)

"""Runnable jobs: each takes a SparkSession and the folder holding the
portfolio tables (and the request table `commands`), and returns the job's
result DataFrame. Parameters take the defaults of a nightly run on the day
after the extract; call the operators directly for other values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_cover.model import COMMAND_SCHEMA, EXTRACT_DAY, SCHEMAS, Context
from travel_cover.operators import analytics, approval_model, catalog, history, identity, lifecycle, pricing, quality, reports, requests
from travel_cover.plans import corrections, lifecycle_run, maintenance, request_jobs
from travel_cover.plans.maintenance import output_folder
from travel_cover.session import cut_lineage
from travel_cover.sources.tables import load_portfolio, read_commands
from travel_cover.streaming import jobs as streams
from travel_cover.streaming import claim_admission, dashboard_stream, lifecycle_stream
from travel_cover.streaming.batches import read_stream

DEFAULT_CONTEXT = Context()


# Reports ---------------------------------------------------------------------

def contract_claim_summary(spark: SparkSession, path: str) -> DataFrame:
    """What each contract earned and cost, highest payout first."""
    return reports.contract_claim_summary(load_portfolio(spark, path))


def claim_success_rates(spark: SparkSession, path: str) -> DataFrame:
    """Share of each contract's claims approved by their assessment."""
    return reports.claim_success_rates(load_portfolio(spark, path))


def active_contracts(spark: SparkSession, path: str) -> DataFrame:
    """Contracts in force with customer, trip, region and plan details."""
    return reports.active_contracts(load_portfolio(spark, path))


def pending_claims(spark: SparkSession, path: str) -> DataFrame:
    """The assessment queue, oldest claim first."""
    return reports.pending_claims(load_portfolio(spark, path))


def claim_details(spark: SparkSession, path: str) -> DataFrame:
    """Full record of every claim with its assessment and payout."""
    return reports.claim_details(load_portfolio(spark, path))


def claim_record_fields(spark: SparkSession, path: str) -> DataFrame:
    """Record views of every claim that an assessment request refers to."""
    ids = _requested_ids(spark, path, "assess", "claim_id")
    return reports.claim_record_fields(load_portfolio(spark, path), ids)


def upcoming_expiries(spark: SparkSession, path: str) -> DataFrame:
    """Active contracts returning within 30 days of the run day."""
    return reports.upcoming_expiries(load_portfolio(spark, path), EXTRACT_DAY, 30)


def monthly_payout_summary(spark: SparkSession, path: str) -> DataFrame:
    """Payouts per month: count, total and mean, newest first."""
    return reports.monthly_payout_summary(load_portfolio(spark, path))


def monthly_payout_series(spark: SparkSession, path: str) -> DataFrame:
    """Monthly payout totals and means labelled YYYY-MM for charts."""
    return reports.monthly_payout_series(load_portfolio(spark, path))


def claim_type_stats(spark: SparkSession, path: str) -> DataFrame:
    """Claims, decisions, approval rate and paid out per claim type."""
    return reports.claim_type_stats(load_portfolio(spark, path))


def claim_type_costs(spark: SparkSession, path: str) -> DataFrame:
    """Claim types ranked by what they paid out."""
    return reports.claim_type_costs(load_portfolio(spark, path))


def claim_type_share(spark: SparkSession, path: str) -> DataFrame:
    """Each claimed type's share of all claims."""
    return reports.claim_type_share(load_portfolio(spark, path))


def decisions_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Approved and rejected counts per claim type."""
    return reports.decisions_by_type(load_portfolio(spark, path))


def contracts_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Contract count per status."""
    return reports.contracts_by_status(load_portfolio(spark, path))


def profitability(spark: SparkSession, path: str) -> DataFrame:
    """Premium, payouts and net with each premium counted once per claim."""
    return reports.profitability(load_portfolio(spark, path))


def profitability_premium_once(spark: SparkSession, path: str) -> DataFrame:
    """Premium counted once per contract against all payouts."""
    return reports.profitability_premium_once(load_portfolio(spark, path))


def portfolio_kpis(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's four headline numbers."""
    return reports.portfolio_kpis(load_portfolio(spark, path))


def premium_vs_payout(spark: SparkSession, path: str) -> DataFrame:
    """Premium against paid out per contract, with display text."""
    return reports.premium_vs_payout(load_portfolio(spark, path))


# Catalog and lookups ---------------------------------------------------------

def active_plans(spark: SparkSession, path: str) -> DataFrame:
    """Plans on sale."""
    return catalog.active_plans(load_portfolio(spark, path))


def regions_by_risk(spark: SparkSession, path: str) -> DataFrame:
    """Regions from lowest to highest multiplier."""
    return catalog.regions_by_risk(load_portfolio(spark, path))


def claim_type_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Claim types with their coverage terms."""
    return catalog.claim_type_catalog(load_portfolio(spark, path))


def plan_price_list(spark: SparkSession, path: str) -> DataFrame:
    """Every plan's daily rate as whole-VND text."""
    return catalog.plan_price_list(load_portfolio(spark, path))


def audit_trail(spark: SparkSession, path: str) -> DataFrame:
    """The audit log in log order."""
    return catalog.audit_trail(load_portfolio(spark, path))


def trip_contract_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Trips that contract and trip-status requests refer to."""
    ids = _requested_ids(spark, path, "contract", "trip_id").unionByName(
        _requested_ids(spark, path, "trip_status", "trip_id")
    )
    return catalog.trip_contract_lookup(load_portfolio(spark, path), ids)


def claim_payout_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Claims that assessment requests refer to."""
    return catalog.claim_payout_lookup(load_portfolio(spark, path), _requested_ids(spark, path, "assess", "claim_id"))


# Pricing ---------------------------------------------------------------------

def calculate_premiums(spark: SparkSession, path: str) -> DataFrame:
    """Today's price of every stored contract's plan and trip."""
    return pricing.calculate_premiums(load_portfolio(spark, path))


def premium_drift(spark: SparkSession, path: str) -> DataFrame:
    """Contracts whose frozen premium differs from today's price."""
    return pricing.premium_drift(load_portfolio(spark, path))


# Analytics -------------------------------------------------------------------

def region_loss_ratio(spark: SparkSession, path: str) -> DataFrame:
    """Premium, payouts and loss ratio per destination region."""
    return analytics.region_loss_ratio(load_portfolio(spark, path))


def plan_loss_ratio(spark: SparkSession, path: str) -> DataFrame:
    """Premium, payouts and loss ratio per plan."""
    return analytics.plan_loss_ratio(load_portfolio(spark, path))


def customer_claim_history(spark: SparkSession, path: str) -> DataFrame:
    """Contracts, premium, claims and money received per customer."""
    return analytics.customer_claim_history(load_portfolio(spark, path))


def monthly_premium_written(spark: SparkSession, path: str) -> DataFrame:
    """Contracts and premium per signing month, with later cancellations."""
    return analytics.monthly_premium_written(load_portfolio(spark, path))


def claim_settlement_times(spark: SparkSession, path: str) -> DataFrame:
    """Exact median and mean days to decision and payout per claim type."""
    return analytics.claim_settlement_times(load_portfolio(spark, path))


def claim_quota_usage(spark: SparkSession, path: str) -> DataFrame:
    """Yearly claim slots used and left for active contracts."""
    return analytics.claim_quota_usage(load_portfolio(spark, path), EXTRACT_DAY)


def quota_breaches(spark: SparkSession, path: str) -> DataFrame:
    """Contract-years whose stored claims exceed the plan's quota."""
    return analytics.quota_breaches(load_portfolio(spark, path))


def top_claiming_contracts(spark: SparkSession, path: str) -> DataFrame:
    """The 100 contracts with the most claims."""
    return analytics.top_claiming_contracts(load_portfolio(spark, path))


def payouts_over_cap(spark: SparkSession, path: str) -> DataFrame:
    """Payouts above their claim type's cap."""
    return analytics.payouts_over_cap(load_portfolio(spark, path))


def earned_premium_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Premium earned in each month of cover, and the contracts that earned it."""
    return history.earned_premium_by_month(load_portfolio(spark, path))


def month_end_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Contracts and claims in each status at every past month end."""
    return history.month_end_statuses(load_portfolio(spark, path))


def peak_travelers_abroad(spark: SparkSession, path: str) -> DataFrame:
    """The most insured travelers in each region on one day, and when."""
    return history.peak_travelers_abroad(load_portfolio(spark, path))


def ultimate_claim_costs(spark: SparkSession, path: str) -> DataFrame:
    """What each filing month's claims will cost once all are paid."""
    return history.ultimate_claim_costs(load_portfolio(spark, path))


def claims_on_closed_contracts(spark: SparkSession, path: str) -> DataFrame:
    """Claims filed after their contract had closed, and what was paid on them."""
    return history.claims_on_closed_contracts(load_portfolio(spark, path))


def restore_past_portfolio(spark: SparkSession, path: str) -> DataFrame:
    """Stores the portfolio as it stood at the end of last year."""
    folder = output_folder(spark, "restore_past_portfolio")
    return corrections.restore_past_portfolio(load_portfolio(spark, path), dt.date(2025, 12, 31), folder)


def rate_adequacy(spark: SparkSession, path: str) -> DataFrame:
    """Expected claim costs against earned premium at today's rates, per plan
    and region."""
    return history.rate_adequacy(load_portfolio(spark, path))


def reconcile_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Where the audit log and the stored rows contradict each other."""
    return history.reconcile_audit_log(load_portfolio(spark, path))


def stale_trip_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Trips whose status contradicts their dates on the run day."""
    return analytics.stale_trip_statuses(load_portfolio(spark, path), EXTRACT_DAY)


def approx_distinct_destinations_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct destinations per region."""
    return analytics.approx_distinct_destinations_by_region(load_portfolio(spark, path))


def approx_distinct_claimants_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct claimants per filing month."""
    return analytics.approx_distinct_claimants_by_month(load_portfolio(spark, path))


def approx_payout_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimated payout quantiles per claim type."""
    return analytics.approx_payout_quantiles(load_portfolio(spark, path))


def claim_backlog_by_age(spark: SparkSession, path: str) -> DataFrame:
    """Open claims per type and age band on the run day."""
    return analytics.claim_backlog_by_age(load_portfolio(spark, path), EXTRACT_DAY)


def contract_returns_by_week(spark: SparkSession, path: str) -> DataFrame:
    """Active contracts returning per week over the next quarter."""
    return analytics.contract_returns_by_week(load_portfolio(spark, path), EXTRACT_DAY)


# Quality ---------------------------------------------------------------------

def check_rows(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows breaking a NOT NULL, length, domain or CHECK rule."""
    return quality.check_rows(load_portfolio(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows breaking a primary or unique key."""
    return quality.check_unique(load_portfolio(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows whose reference has no parent."""
    return quality.check_foreign_keys(load_portfolio(spark, path))


def lifecycle_consistency_check(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows whose state contradicts related rows."""
    return quality.lifecycle_consistency_check(load_portfolio(spark, path))


# Requests --------------------------------------------------------------------

def normalize_requests(spark: SparkSession, path: str) -> DataFrame:
    """Typed, trimmed request values with the first unparseable field."""
    return requests.normalize_requests(read_commands(spark, path))


def intake_requests(spark: SparkSession, path: str) -> DataFrame:
    """Stores usable and rejected requests apart; returns the status of every
    distinct request."""
    return request_jobs.intake_requests(read_commands(spark, path), output_folder(spark, "intake_requests"))


def check_intake(spark: SparkSession, path: str) -> DataFrame:
    """The web forms' extra rules applied to parsed requests."""
    return requests.check_intake(read_commands(spark, path))


def quote_premiums(spark: SparkSession, path: str) -> DataFrame:
    """Duration and premium quotes for booking requests."""
    bookings = requests.normalize_requests(read_commands(spark, path)).filter(
        (F.col("kind") == "booking") & F.col("parse_error").isNull()
    )
    return pricing.quote_premiums(load_portfolio(spark, path), bookings)


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """Customer ids for every cleanly parsed enrollment, in seq order."""
    rows = requests.normalize_requests(read_commands(spark, path)).filter(
        (F.col("kind") == "enroll") & F.col("parse_error").isNull()
    )
    p = load_portfolio(spark, path)
    return lifecycle.with_new_ids(rows.select("seq"), "customer_id", lifecycle.highest_id(p, "customers"))


# Lifecycle rules -------------------------------------------------------------

def _usable(spark: SparkSession, path: str, kind: str) -> DataFrame:
    # Stored once: every lookup of a rule reads them again.
    return cut_lineage(requests.usable_requests(read_commands(spark, path), kind))


def enroll_customers(spark: SparkSession, path: str) -> DataFrame:
    """Enrolls customers whose national id is not taken."""
    return request_jobs.enroll_customers(
        load_portfolio(spark, path), _usable(spark, path, "enroll"), output_folder(spark, "enroll_customers")
    )


def register_trips(spark: SparkSession, path: str) -> DataFrame:
    """Registers trips as upcoming."""
    return request_jobs.register_trips(
        load_portfolio(spark, path), _usable(spark, path, "trip"), output_folder(spark, "register_trips")
    )


def issue_contracts(spark: SparkSession, path: str) -> DataFrame:
    """Prices trips and issues contracts, one per trip."""
    return request_jobs.issue_contracts(
        load_portfolio(spark, path), _usable(spark, path, "contract"), output_folder(spark, "issue_contracts")
    )


def admit_claims(spark: SparkSession, path: str) -> DataFrame:
    """Claim admission decisions against status and yearly quota."""
    return lifecycle.admit_claims(load_portfolio(spark, path), _usable(spark, path, "claim"))


def file_claims(spark: SparkSession, path: str) -> DataFrame:
    """Stores the claims that admitted requests create."""
    return request_jobs.file_claims(
        load_portfolio(spark, path), _usable(spark, path, "claim"), output_folder(spark, "file_claims")
    )


def _assess_and_settle(spark: SparkSession, path: str, job: str) -> tuple[DataFrame, DataFrame]:
    return request_jobs.assess_and_settle(
        load_portfolio(spark, path), _usable(spark, path, "assess"), output_folder(spark, job), DEFAULT_CONTEXT
    )


def assess_claims(spark: SparkSession, path: str) -> DataFrame:
    """Assesses open claims, one final decision each, and settles them;
    returns the decisions."""
    return _assess_and_settle(spark, path, "assess_claims")[0]


def settle_claims(spark: SparkSession, path: str) -> DataFrame:
    """The same job as `assess_claims`; returns the claim status changes and
    payouts of accepted assessments."""
    return _assess_and_settle(spark, path, "settle_claims")[1]


def _settled(spark: SparkSession, path: str) -> DataFrame:
    p = load_portfolio(spark, path)
    outcome = lifecycle.assess_claims(p, _usable(spark, path, "assess"))
    return lifecycle.settle_claims(outcome.created, lifecycle.highest_id(p, "payouts"))


def audit_claim_status(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows for claim status changes."""
    return lifecycle.audit_claim_status(_settled(spark, path), DEFAULT_CONTEXT)


def audit_payouts(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows for new payouts."""
    return lifecycle.audit_payouts(lifecycle.new_payouts(_settled(spark, path)), DEFAULT_CONTEXT)


def apply_trip_status(spark: SparkSession, path: str) -> DataFrame:
    """Updates trip statuses and closes the contracts of ended trips."""
    return request_jobs.apply_trip_status(
        load_portfolio(spark, path), _usable(spark, path, "trip_status"),
        output_folder(spark, "apply_trip_status"), DEFAULT_CONTEXT,
    )


def audit_contract_status(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows for contract closures."""
    changes = lifecycle.apply_trip_status(load_portfolio(spark, path), _usable(spark, path, "trip_status")).created
    return lifecycle.audit_contract_status(changes, DEFAULT_CONTEXT)


def book_trips(spark: SparkSession, path: str) -> DataFrame:
    """Bookings: trip, quote and contract in one request."""
    return request_jobs.book_trips(
        load_portfolio(spark, path), _usable(spark, path, "booking"), output_folder(spark, "book_trips")
    )


def delete_trips(spark: SparkSession, path: str) -> DataFrame:
    """Deletes the trips that status requests asked to cancel, keeping
    insured ones."""
    ids = _usable(spark, path, "trip_status").filter(F.col("trip_status") == "cancelled").select("trip_id")
    return request_jobs.delete_trips(load_portfolio(spark, path), ids, output_folder(spark, "delete_trips"))


def purge_customers(spark: SparkSession, path: str) -> DataFrame:
    """Purges the stored customers whose national id an enrollment request
    names again, with everything they hold."""
    ids = _usable(spark, path, "enroll").select("national_id")
    return request_jobs.purge_customers(load_portfolio(spark, path), ids, output_folder(spark, "purge_customers"))


def run_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    """Applies every request of the stream in arrival order and writes the
    next version of the portfolio; returns per-request outcomes and the ids
    they created."""
    run = lifecycle_run.run_lifecycle(load_portfolio(spark, path), read_commands(spark, path), DEFAULT_CONTEXT)
    return lifecycle_run.write_lifecycle_version(run, output_folder(spark, "run_lifecycle"))


def replay_requests(spark: SparkSession, path: str) -> DataFrame:
    """Clears out customers whom requests enroll again, applies every request,
    and reports what changed in each table."""
    folder = output_folder(spark, "replay_requests")
    return corrections.replay_requests(load_portfolio(spark, path), read_commands(spark, path), folder, DEFAULT_CONTEXT)


# People ----------------------------------------------------------------------

def find_customers(spark: SparkSession, path: str) -> DataFrame:
    """Looks up every name and national id that enrollment requests carry,
    as an agent would before enrolling someone again."""
    enroll = read_commands(spark, path).filter(F.col("kind") == "enroll")
    terms = enroll.select(F.col("full_name").alias("term")).unionByName(
        enroll.select(F.col("national_id").alias("term"))
    )
    return identity.find_customers(load_portfolio(spark, path), terms)


def double_claimed_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Claims that one person seems to have filed on several contracts."""
    return identity.double_claimed_incidents(load_portfolio(spark, path))


def duplicate_customer_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of customers that look like one person enrolled twice."""
    return identity.duplicate_customer_candidates(load_portfolio(spark, path))


def catch_up_portfolio(spark: SparkSession, path: str) -> DataFrame:
    """Brings trips, contracts and claims up to date and pays what is due;
    returns every changed or new record."""
    folder = output_folder(spark, "catch_up_portfolio")
    return corrections.catch_up_portfolio(load_portfolio(spark, path), folder, DEFAULT_CONTEXT)


def merge_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    """Merges customers enrolled twice and moves their contracts."""
    folder = output_folder(spark, "merge_duplicate_customers")
    return corrections.merge_duplicate_customers(load_portfolio(spark, path), folder)


def customer_identity_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Customers grouped into likely identities."""
    return identity.customer_identity_clusters(load_portfolio(spark, path))


# Jobs that write -------------------------------------------------------------

def check_portfolio_integrity(spark: SparkSession, path: str) -> DataFrame:
    """Writes every violation and returns counts per table and rule."""
    folder = output_folder(spark, "check_portfolio_integrity")
    return maintenance.check_portfolio_integrity(spark, load_portfolio(spark, path), folder)


def load_portfolio_history(spark: SparkSession, path: str) -> DataFrame:
    """Loads exported history with quarantine and payout audit rows."""
    folder = output_folder(spark, "load_portfolio_history")
    return maintenance.load_portfolio_history(spark, load_portfolio(spark, path), folder, DEFAULT_CONTEXT)


def refresh_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Writes every dashboard dataset from one snapshot."""
    folder = output_folder(spark, "refresh_dashboard")
    return maintenance.refresh_dashboard(spark, load_portfolio(spark, path), folder)


# Streams ---------------------------------------------------------------------

def _stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = output_folder(spark, job)
    return f"{folder}/out", f"{folder}/checkpoint"


def stream_monthly_payouts(spark: SparkSession, path: str) -> DataFrame:
    """The monthly payout summary kept current from the payout feed."""
    out, checkpoint = _stream_folders(spark, "stream_monthly_payouts")
    payouts = read_stream(spark, path, "payouts", SCHEMAS["payouts"])
    return streams.stream_monthly_payouts(spark, payouts, out, checkpoint)


def stream_claim_admission(spark: SparkSession, path: str) -> DataFrame:
    """Claim admission applied to the request stream."""
    out, checkpoint = _stream_folders(spark, "stream_claim_admission")
    commands = read_stream(spark, path, "commands", COMMAND_SCHEMA)
    return claim_admission.stream_claim_admission(spark, load_portfolio(spark, path), commands, out, checkpoint)


def stream_trip_closures(spark: SparkSession, path: str) -> DataFrame:
    """Trip status updates applied to the request stream."""
    out, checkpoint = _stream_folders(spark, "stream_trip_closures")
    commands = read_stream(spark, path, "commands", COMMAND_SCHEMA)
    return streams.stream_trip_closures(spark, load_portfolio(spark, path), commands, out, checkpoint, DEFAULT_CONTEXT)


def stream_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    """Every lifecycle rule applied to the request stream."""
    out, checkpoint = _stream_folders(spark, "stream_lifecycle")
    commands = read_stream(spark, path, "commands", COMMAND_SCHEMA)
    return lifecycle_stream.stream_lifecycle(spark, load_portfolio(spark, path), commands, out, checkpoint, DEFAULT_CONTEXT)


def stream_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's figures kept current from the request stream."""
    out, checkpoint = _stream_folders(spark, "stream_dashboard")
    commands = read_stream(spark, path, "commands", COMMAND_SCHEMA)
    return dashboard_stream.stream_dashboard(spark, load_portfolio(spark, path), commands, out, checkpoint, DEFAULT_CONTEXT)


# Models ----------------------------------------------------------------------

def claim_approval_model(spark: SparkSession, path: str) -> DataFrame:
    """Trains on every assessed claim and scores the open queue."""
    p = load_portfolio(spark, path)
    return approval_model.score_queue(p, approval_model.train_approval_model(p))


# Helpers ---------------------------------------------------------------------

def _requested_ids(spark: SparkSession, path: str, kind: str, column: str) -> DataFrame:
    """Distinct ids that requests of one kind refer to."""
    commands = read_commands(spark, path)
    return commands.filter((F.col("kind") == kind) & F.col(column).isNotNull()).select(column).distinct()

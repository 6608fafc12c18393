"""What request jobs store can be read back as the next portfolio, and removed
rows never give their ids away. The requests are made up for the test."""

import pytest

from tests.test_seed import TODAY, _commands, seed
from travel_cover.model import Context
from travel_cover.operators.requests import usable_requests
from travel_cover.plans import request_jobs as jobs
from travel_cover.plans.lifecycle_run import run_lifecycle, write_lifecycle_version
from travel_cover.sources.tables import is_complete, load_portfolio

CONTEXT = Context(as_of=TODAY)
PERSON = {"kind": "enroll", "full_name": "Ida Holm", "date_of_birth": "1990-02-03", "phone": "0915000000"}
REQUESTS = [
    PERSON | {"national_id": "155"},
    PERSON | {"national_id": "155"},
    {"kind": "trip", "destination": "Ridge walk", "region_id": 20, "departure_date": "2026-07-01",
     "return_date": "2026-07-11", "num_travelers": "3"},
    {"kind": "contract", "customer_id": 15, "trip_id": 106, "plan_id": 1},
    {"kind": "claim", "contract_id": 205, "claim_type_id": 1, "incident_description": "boots stolen"},
    {"kind": "assess", "claim_id": 305, "result": "approved", "approved_amount": "700", "assessor_note": "ok"},
    {"kind": "assess", "claim_id": 304, "result": "rejected", "assessor_note": "no"},
    {"kind": "trip_status", "trip_id": 106, "trip_status": "completed"},
    {"kind": "booking", "customer_id": 15, "plan_id": 1, "destination": "Pier", "region_id": 10,
     "departure_date": "2026-08-01", "return_date": "2026-08-03", "num_travelers": "1", "confirmed": True},
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_jobs_in_turn_store_the_same_portfolio_as_one_run(spark, tmp_path):
    commands = _commands(spark, REQUESTS)
    start = seed(spark)
    steps = [
        ("enroll", jobs.enroll_customers), ("trip", jobs.register_trips), ("contract", jobs.issue_contracts),
        ("claim", jobs.file_claims), ("assess", lambda p, r, f: jobs.assess_and_settle(p, r, f, CONTEXT)),
        ("trip_status", lambda p, r, f: jobs.apply_trip_status(p, r, f, CONTEXT)), ("booking", jobs.book_trips),
    ]
    p = start
    for kind, job in steps:
        folder = f"{tmp_path}/{kind}"
        job(p, usable_requests(commands, kind), folder)
        p = jobs.stored_portfolio(p, folder)
    refused = spark.read.parquet(f"{tmp_path}/enroll/rejected_requests.parquet").collect()
    assert [(r.seq, r.reason) for r in refused] == [(2, "DUPLICATE_NATIONAL_ID")]

    whole = f"{tmp_path}/whole"
    outcomes = write_lifecycle_version(run_lifecycle(start, commands, CONTEXT), whole)
    assert {r.seq: r.outcome for r in outcomes.collect()} == {
        seq: "rejected" if seq == 2 else "accepted" for seq in range(1, 10)
    }
    assert is_complete(spark, whole)
    for name, table in load_portfolio(spark, whole).tables().items():
        assert _rows(table) == _rows(p.table(name)), name
    assert p.customers.count() == start.customers.count() + 1
    assert p.contracts.count() == start.contracts.count() + 2
    assert p.audit_log.count() == start.audit_log.count() + 4  # two claims, a payout, a contract


def test_ids_of_purged_rows_stay_taken(spark, tmp_path):
    start = seed(spark)
    last = start.customers.orderBy("customer_id", ascending=False).first()
    counts = jobs.purge_customers(start, spark.createDataFrame([(last.national_id,)], "national_id string"), f"{tmp_path}/purge")
    assert {r.table_name: r.rows_removed for r in counts.collect()}["customers"] == 1
    p = jobs.stored_portfolio(start, f"{tmp_path}/purge")
    assert p.customers.filter(f"customer_id = {last.customer_id}").count() == 0

    run = run_lifecycle(p, _commands(spark, [PERSON | {"national_id": "155"}]), CONTEXT)
    write_lifecycle_version(run, f"{tmp_path}/next")
    p = load_portfolio(spark, f"{tmp_path}/next")
    new = p.customers.filter("national_id = '155'").first()
    assert new.customer_id == last.customer_id + 1

    jobs.purge_customers(p, spark.createDataFrame([("155",)], "national_id string"), f"{tmp_path}/again")
    p = jobs.stored_portfolio(p, f"{tmp_path}/again")
    again = jobs.enroll_customers(p, usable_requests(_commands(spark, [PERSON | {"national_id": "156"}])), f"{tmp_path}/last")
    assert again.first().customer_id == last.customer_id + 2


def test_deleted_trips_are_gone_and_their_ids_stay_taken(spark, tmp_path):
    start = seed(spark)
    insured = start.contracts.select("trip_id")
    free = start.trips.join(insured, "trip_id", "left_anti").select("trip_id")
    wanted = free.union(insured).union(spark.createDataFrame([(999,)], "trip_id long"))
    got = {r.trip_id: r.reason for r in jobs.delete_trips(start, wanted, f"{tmp_path}/d").collect()}
    assert got == {r.trip_id: None for r in free.collect()} | {r.trip_id: "TRIP_INSURED" for r in insured.collect()} | {
        999: "TRIP_NOT_FOUND"
    }
    left = jobs.stored_portfolio(start, f"{tmp_path}/d")
    assert _rows(left.trips.select("trip_id")) == _rows(insured.distinct())
    trip = usable_requests(_commands(spark, [REQUESTS[2]]))
    assert jobs.register_trips(left, trip, f"{tmp_path}/t").first().trip_id == 106


def test_intake_stores_usable_and_rejected_requests_apart(spark, tmp_path):
    rows = jobs.intake_requests(_commands(spark, [REQUESTS[0], {"kind": "gift"}]), f"{tmp_path}/in")
    assert [(r.seq, r.status, r.reason) for r in rows.orderBy("seq").collect()] == [
        (1, "usable", None), (2, "rejected", "BAD_KIND")
    ]
    usable = spark.read.parquet(f"{tmp_path}/in/requests.parquet/status=usable")
    assert usable.first().full_name == "Ida Holm"


def test_an_unfinished_job_is_not_read(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.stored_portfolio(seed(spark), f"{tmp_path}/none")

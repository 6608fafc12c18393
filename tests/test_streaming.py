"""Streaming jobs, fed the request and payout tables in several files and
restarted half way, end with the same rows as the batch jobs over the whole
tables (the request table carries redelivered copies of some requests)."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import counted, data_root
from tests.oracle import rows_of_spark
from travel_cover.model import COMMAND_SCHEMA, SCHEMAS, Context
from travel_cover.operators import lifecycle as L
from travel_cover.operators import reports
from travel_cover.operators.dashboard import FIGURES, dashboard_figures
from travel_cover.operators.requests import usable_requests
from travel_cover.plans.lifecycle_run import run_lifecycle, write_lifecycle_version
from travel_cover.sources.tables import load_portfolio, read_commands, read_table
from travel_cover.streaming import jobs as S
from travel_cover.streaming import claim_admission, dashboard_stream, lifecycle_stream
from travel_cover.streaming.batches import last_batch

PARTS = 4


def _split(df, folder, name, order):
    """Writes `df` as PARTS files in `order`, each part a separate file."""
    ranked = df.withColumn("_order", F.expr(order)).withColumn("_part", F.ntile(PARTS).over(Window.orderBy("_order"))).persist()
    for i in range(1, PARTS + 1):
        ranked.filter(F.col("_part") == i).drop("_part", "_order").coalesce(1).write.parquet(f"{folder}/{name}-{i}")
    ranked.unpersist()


def _staged(spark, path, name, schema, order):
    stage = tempfile.mkdtemp(prefix="stream-src-")
    _split(read_table(spark, path, name) if name != "commands" else read_commands(spark, path), stage, name, order)
    return stage


def _stream_in_two_runs(spark, stage, name, schema, start):
    """Feeds the first half of the files and stops, then adds the rest and
    resumes from the same checkpoint and output folders."""
    work = tempfile.mkdtemp(prefix="stream-run-")
    source = f"{work}/source"
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    os.makedirs(source)
    files = sorted(os.listdir(stage))
    for i, part in enumerate(files):
        os.symlink(f"{stage}/{part}", f"{source}/{part}")
        if i == len(files) // 2 - 1:
            start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*"), out, ckpt)
    return start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*"), out, ckpt)


@pytest.fixture(scope="module")
def path():
    return os.path.join(data_root(), "sf0.001")


def test_stream_monthly_payouts_equals_batch(spark, path):
    stage = _staged(spark, path, "payouts", SCHEMAS["payouts"], "payout_id")
    got = _stream_in_two_runs(spark, stage, "payouts", SCHEMAS["payouts"],
                              lambda src, out, ck: S.stream_monthly_payouts(spark, src, out, ck))
    want = reports.monthly_payout_summary(load_portfolio(spark, path)).drop("position")
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


@pytest.mark.parametrize("order", ["seq", "rand(3)", "-seq"])
def test_stream_claim_admission_equals_batch(spark, path, order):
    """Requests in order, shuffled (copies of one in several batches) and newest first."""
    p = load_portfolio(spark, path)
    stage = _staged(spark, path, "commands", COMMAND_SCHEMA, order)
    seen = []

    def start(src, out, ck):
        got = claim_admission.stream_claim_admission(spark, p, src, out, ck)
        seen.append({r.seq: r.claim_id for r in claim_admission.admitted_claims(spark, out).collect()})
        seen.append(out)
        return got

    got = _stream_in_two_runs(spark, stage, "commands", COMMAND_SCHEMA, start)
    requests = usable_requests(read_commands(spark, path), "claim")
    want = L.admit_claims(p, requests)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
    claims = L.file_claims(p, requests).created
    stored = claim_admission.admitted_claims(spark, seen[1])
    assert rows_of_spark(stored.drop("claim_id").select(*claims.drop("claim_id").columns)) == rows_of_spark(claims.drop("claim_id"))
    half, _, whole, _ = seen
    assert all(whole[seq] == claim for seq, claim in half.items() if seq in whole)  # an id stays with its claim
    assert len(set(whole.values())) == len(whole) and min(whole.values()) > L.highest_id(p, "claims")
    if order == "seq":
        assert rows_of_spark(stored.select(*claims.columns)) == rows_of_spark(claims)


def test_stream_trip_closures_equals_batch(spark, path):
    p = load_portfolio(spark, path)
    stage = _staged(spark, path, "commands", COMMAND_SCHEMA, "seq")
    got = _stream_in_two_runs(spark, stage, "commands", COMMAND_SCHEMA,
                              lambda src, out, ck: S.stream_trip_closures(spark, p, src, out, ck))
    want = L.apply_trip_status(p, usable_requests(read_commands(spark, path), "trip_status")).result
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


@pytest.mark.parametrize("order, most", [("seq", 1), ("rand(7)", 8), ("-seq", 2)])
def test_stream_lifecycle_equals_batch(spark, path, monkeypatch, order, most):
    """Requests in order, shuffled (copies of one in several batches) and newest first."""
    monkeypatch.setattr(lifecycle_stream, "MOST_STRETCHES", most)
    p = load_portfolio(spark, path)
    stage = _staged(spark, path, "commands", COMMAND_SCHEMA, order)
    work = {}

    def start(src, out, ck):
        work["out"] = out
        return lifecycle_stream.stream_lifecycle(spark, p, src, out, ck)

    got = _stream_in_two_runs(spark, stage, "commands", COMMAND_SCHEMA, start)
    want = run_lifecycle(p, read_commands(spark, path))
    assert rows_of_spark(got.select(*want.outcomes.columns)) == rows_of_spark(want.outcomes)
    streamed = lifecycle_stream.current_portfolio(spark, p, work["out"])
    for name in lifecycle_stream.CHANGED_TABLES:
        assert rows_of_spark(streamed.table(name)) == rows_of_spark(want.portfolio.table(name)), name
    last = last_batch(spark, work["out"])
    assert last == PARTS - 1
    assert len(lifecycle_stream.stretches_after(spark, work["out"], last)) <= most


@pytest.mark.parametrize("order", ["seq", "rand(5)"])
def test_stream_dashboard_equals_reports(spark, path, order, tmp_path):
    p = load_portfolio(spark, path)
    stage = _staged(spark, path, "commands", COMMAND_SCHEMA, order)
    got = _stream_in_two_runs(spark, stage, "commands", COMMAND_SCHEMA,
                              lambda src, out, ck: dashboard_stream.stream_dashboard(spark, p, src, out, ck))
    write_lifecycle_version(run_lifecycle(p, read_commands(spark, path)), str(tmp_path))
    now = load_portfolio(spark, str(tmp_path))
    figures = {(r.report, r.item, r.figure): r.value for r in got.collect()}
    want = {("portfolio_kpis", "all", name): reports.portfolio_kpis(now).first()[name] for name in FIGURES["portfolio_kpis"]}
    for row in reports.monthly_payout_summary(now).collect():
        item = f"{row.payout_year}-{row.payout_month:02d}"
        want |= {("monthly_payout_summary", item, name): row[name] for name in FIGURES["monthly_payout_summary"]}
    for row in reports.claim_type_stats(now).collect():
        want |= {("claim_type_stats", str(row.claim_type_id), name): row[name] for name in FIGURES["claim_type_stats"]}
    assert figures == want
    assert rows_of_spark(dashboard_figures(p)) != rows_of_spark(got)


def test_stream_trip_closures_stores_what_an_older_update_changes(spark, path):
    """A completion closes two contracts; a cancellation of one of their trips
    with a smaller seq arrives later. The updates are made up for the test."""
    p = load_portfolio(spark, path)
    like = read_commands(spark, path).filter("kind = 'trip_status'").limit(1)
    open_trips = p.trips.filter(F.col("trip_status").isin("upcoming", "ongoing"))
    active = p.contracts.filter("contract_status = 'active'").join(open_trips, "trip_id", "left_semi")
    one, two = active.orderBy("contract_id").limit(2).collect()
    work = tempfile.mkdtemp(prefix="stream-run-")
    source, out = f"{work}/source", f"{work}/out"
    for batch in ([(10, one.trip_id, "completed"), (11, two.trip_id, "completed")], [(5, one.trip_id, "cancelled")]):
        updates = spark.createDataFrame(batch, S.CHANGE_SCHEMA)
        rows = like.drop("seq", "trip_id", "trip_status").crossJoin(updates).select(*COMMAND_SCHEMA.fieldNames())
        rows.coalesce(1).write.mode("append").parquet(source)
        S.stream_trip_closures(spark, p, spark.readStream.schema(COMMAND_SCHEMA).parquet(source), out, f"{work}/ck")
    requests = usable_requests(spark.read.schema(COMMAND_SCHEMA).parquet(source), "trip_status")
    want = L.audit_contract_status(L.apply_trip_status(p, requests).created, Context())
    audit = S.closure_audit(spark, out)
    assert rows_of_spark(audit.select(*want.columns)) == rows_of_spark(want)
    top = L.highest_id(p, "audit_log")
    assert {r.record_id: (r.log_id, r.seq, r.new_status) for r in audit.collect()} == {
        one.contract_id: (top + 1, 5, "cancelled"), two.contract_id: (top + 2, 11, "expired")
    }
    now = S.latest_portfolio(spark, p, out)
    changed = now.contracts.exceptAll(p.contracts).select("contract_id", "contract_status").collect()
    assert {tuple(r) for r in changed} == {(one.contract_id, "cancelled"), (two.contract_id, "expired")}
    changed = now.trips.exceptAll(p.trips).select("trip_id", "trip_status").collect()
    assert {tuple(r) for r in changed} == {(one.trip_id, "completed"), (two.trip_id, "completed")}
    assert now.audit_log.count() == p.audit_log.count() + 2


def test_claim_requests_are_parsed_once_per_batch(spark, path):
    commands, passed = counted(read_commands(spark, path))
    claim_admission._look_up(load_portfolio(spark, path), commands).collect()
    assert passed.value == read_commands(spark, path).count()

"""Streaming jobs over the request stream and the payout feed.

Every job reads its input with Structured Streaming and keeps its progress
in a streaming checkpoint folder, so a stopped job resumes where it left
off. Rule-applying jobs use `foreachBatch`: each micro-batch writes its rows
into a folder named after its batch id and writes a completion marker last;
a batch replayed after a restart finds its marker and changes nothing, so no
row, id, payout or audit entry is produced twice. Redelivered copies of a
request share its seq and are dropped against the seqs already decided.

Trip closures equal their batch rule however the stream is split, even when
older requests arrive after newer ones. Claim admission is in `claim_admission`,
the stream of all kinds of requests in `lifecycle_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travel_cover.model import FIRST_COLUMN, SCHEMAS, Context, Portfolio
from travel_cover.operators import lifecycle as L
from travel_cover.operators.reports import mean_whole
from travel_cover.operators.requests import intake, normalize_requests
from travel_cover.plans.lifecycle_run import overlay
from travel_cover.session import cut_lineage
from travel_cover.sources.tables import _fs, exists, is_complete, mark_complete, write_and_read, write_table
from travel_cover.streaming.batches import batch_folder, run_until_caught_up
from travel_cover.streaming.lifecycle_stream import CHANGED_TABLES


def _plus(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """A copy of `schema` with one more column (StructType.add mutates)."""
    return T.StructType([*schema.fields, T.StructField(name, dtype)])


def _numbered_changes(name: str) -> T.StructType:
    """Rows of a stored table with the seq that caused them and the batch that
    wrote them."""
    return _plus(_plus(SCHEMAS[name], "seq", T.LongType()), "version", T.LongType())


def completed_batches(spark: SparkSession, out: str) -> list[str]:
    """Folders of completed batches, oldest first."""
    fs, root = _fs(spark, f"{out.rstrip('/')}/batches")
    if not fs.exists(root):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(root))
    folders = [f"{out.rstrip('/')}/batches/{n}" for n in names]
    return [f for f in folders if is_complete(spark, f)]


def read_batches(spark: SparkSession, out: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows a job wrote to `table`, across its completed batches."""
    paths = [f"{f}/{table}.parquet" for f in completed_batches(spark, out)]
    existing = [p for p in paths if _fs(spark, p)[0].exists(_fs(spark, p)[1])]
    if not existing:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*existing)


def _latest(log: DataFrame, key: str) -> DataFrame:
    """The row of the highest version for every `key`."""
    return log.groupBy(key).agg(F.max_by(F.struct(*log.columns), "version").alias("_row")).select("_row.*")


# Monthly payouts -------------------------------------------------------------

SUMMARY_SCHEMA = T.StructType([
    T.StructField("payout_year", T.IntegerType()),
    T.StructField("payout_month", T.IntegerType()),
    T.StructField("num_payouts", T.LongType()),
    T.StructField("total_amount", T.DecimalType(20, 2)),
])


def stream_monthly_payouts(spark: SparkSession, payouts: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keeps per-month payout counts and totals as Spark streaming state (no
    watermark: a payout for an old month updates it whenever it arrives) and
    writes the updated months of each micro-batch. Returns the current
    summary with the mean in whole VND."""
    monthly = payouts.groupBy(
        F.year("payout_date").cast("int").alias("payout_year"), F.month("payout_date").cast("int").alias("payout_month")
    ).agg(F.count(F.lit(1)).alias("num_payouts"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(out, batch_id)
        if is_complete(spark, folder):
            return
        write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), folder, "months")
        mark_complete(spark, folder)

    query = (
        monthly.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    updates = read_batches(spark, out, "months", _plus(SUMMARY_SCHEMA, "batch_id", T.LongType()))
    latest = updates.groupBy("payout_year", "payout_month").agg(F.max_by(F.struct("num_payouts", "total_amount"), "batch_id").alias("v"))
    return latest.select(
        "payout_year", "payout_month", F.col("v.num_payouts").alias("num_payouts"),
        F.col("v.total_amount").alias("total_amount"),
        mean_whole(F.col("v.total_amount"), F.col("v.num_payouts")).alias("avg_amount"),
    )


# Trip closures ---------------------------------------------------------------

CHANGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("trip_status", T.StringType()),
])


def _new_usable(spark: SparkSession, batch: DataFrame, kind: str | None, seen: DataFrame) -> DataFrame:
    rows = intake(normalize_requests(batch))
    if kind is not None:
        rows = rows.filter(F.col("kind") == kind)
    return rows.join(seen.select("seq"), "seq", "left_anti")


def closure_audit(spark: SparkSession, out: str) -> DataFrame:
    """The audit row of every contract closed so far, with the seq of the
    closing update."""
    log = read_batches(spark, out, "changes_audit_log", _numbered_changes("audit_log"))
    return _latest(log, "record_id").drop("version")


def stream_trip_closures(spark: SparkSession, p: Portfolio, commands: DataFrame, out: str, checkpoint: str,
                         ctx: Context = Context()) -> DataFrame:
    """Applies trip-status updates as they arrive, closing active contracts on
    a trip's first move from open to closed. Each batch applies all accepted
    updates of the trips it names in seq order and writes these trips, their
    closed contracts and the audit rows that are new. An older update arriving
    late may change how a contract closed; its audit row is then written again
    under the same log_id, and `closure_audit` reads the last one. Returns one
    row per updated trip with its stored and final trip and contract statuses;
    `latest_portfolio` gives the current tables."""
    logged = L.highest_id(p, "audit_log")

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(out, batch_id)
        if is_complete(spark, folder):
            return

        def write_changes(name: str, rows: DataFrame, *more: str) -> None:
            version = F.lit(batch_id).cast("long").alias("version")
            write_table(rows.select(*SCHEMAS[name].fieldNames(), *more, version), folder, f"changes_{name}")

        seen = read_batches(spark, out, "seen", T.StructType([T.StructField("seq", T.LongType())]))
        rows = _new_usable(spark, batch, "trip_status", seen).filter(F.col("status") == "usable")
        trips = L.named(p.trips, rows, "trip_id").select("trip_id", F.lit(True).alias("_trip_found"))
        decided = L.decide_trip_updates(rows.select("seq", "trip_id", "trip_status").join(trips, "trip_id", "left"))
        write_table(rows.select("seq"), folder, "seen")
        accepted = write_and_read(
            decided.filter(F.col("reason").isNull()).select("seq", "trip_id", "trip_status"), folder, "updates"
        )
        earlier = L.named(read_batches(spark, out, "updates", CHANGE_SCHEMA), accepted, "trip_id")
        outcome = L.apply_trip_status(p, accepted.unionByName(earlier))
        statuses = outcome.result.select("trip_id", F.col("new_trip_status").alias("trip_status")).distinct()
        write_changes("trips", p.trips.drop("trip_status").join(statuses, "trip_id"))
        closed = cut_lineage(outcome.created)
        statuses = closed.select("contract_id", F.col("new_status").alias("contract_status")).distinct()
        write_changes("contracts", p.contracts.drop("contract_status").join(statuses, "contract_id"))

        stored = closure_audit(spark, out)
        after = stored.agg(F.max("log_id")).first()[0] or logged
        before = stored.select("record_id", "log_id", F.struct("seq", "new_status").alias("_before"))
        audit = L.audit_contract_status(closed, ctx).join(before, "record_id", "left")
        replaced = audit.filter(F.col("_before") != F.struct("seq", "new_status"))
        added = L.with_new_ids(audit.filter(F.col("log_id").isNull()).drop("log_id"), "log_id", after)
        write_changes("audit_log", added.unionByName(replaced), "seq")
        mark_complete(spark, folder)

    run_until_caught_up(commands, handle, checkpoint)
    # Whether an update is accepted does not depend on other updates, and
    # closures follow from all accepted updates in seq order, so the result
    # is the batch rule over everything accepted so far.
    accepted = read_batches(spark, out, "updates", CHANGE_SCHEMA)
    return L.apply_trip_status(p, accepted).result


def latest_portfolio(spark: SparkSession, p: Portfolio, out: str) -> Portfolio:
    """The stored portfolio with the changes of every completed batch of a
    stream laid over it (a later batch wins for the same id)."""
    done = completed_batches(spark, out)
    changes = {}
    for name in CHANGED_TABLES:
        schema = _plus(SCHEMAS[name], "version", T.LongType())
        paths = [f"{folder}/changes_{name}.parquet" for folder in done if exists(spark, folder, f"changes_{name}")]
        if paths:
            changes[name] = spark.read.schema(schema).parquet(*paths).filter(F.col(FIRST_COLUMN[name]).isNotNull())
    return overlay(p, changes)

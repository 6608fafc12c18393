"""The whole request stream applied to the portfolio, in any order of arrival.

Requests take effect in the order of their seq, and a late one can change what
became of every request after it: it may take a trip, a quota slot or an id. So
the history of applied requests is kept as a few stretches, each covering its
own range of seqs, with its requests, their outcomes and the rows they changed.

- A batch of newer requests becomes a stretch of its own, decided on the stored
  portfolio with the changes of all stretches laid over it.
- A batch with late requests undoes the stretches that reach beyond the first of
  them and decides their requests again, together with the new ones.
- Beyond `MOST_STRETCHES` the smallest neighbours are merged, so the newest
  stretches stay short and a request that is a little late undoes little. A
  batch reads a bounded number of stretches, however many came before.

Every batch writes into a folder of its own: new stretches, the list of those
that now count, and a completion marker last. A batch replayed after a restart
finds its marker and changes nothing.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travel_cover.model import COMMAND_SCHEMA, FIRST_COLUMN, SCHEMAS, Context, Portfolio
from travel_cover.plans.lifecycle_run import overlay, run_lifecycle
from travel_cover.session import cut_lineage
from travel_cover.sources.tables import is_complete, mark_complete, table_path, write_table
from travel_cover.streaming.batches import batch_folder, last_batch, run_until_caught_up

MOST_STRETCHES = 8
CHANGED_TABLES = ("customers", "trips", "contracts", "claims", "assessments", "payouts", "audit_log")
OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("new_id", T.LongType()),
])
REJECTED_SCHEMA = T.StructType([f for f in OUTCOME_SCHEMA.fields if f.name in ("seq", "kind", "reason")])
TABLES = {
    "requests": COMMAND_SCHEMA, "request_outcomes": OUTCOME_SCHEMA, "rejected_requests": REJECTED_SCHEMA,
} | {f"changes_{name}": SCHEMAS[name] for name in CHANGED_TABLES}


@dataclasses.dataclass(frozen=True)
class Stretch:
    """Applied requests from seq `first` to `last`; `folder` lies under the
    stream's output folder."""

    folder: str
    first: int
    last: int
    requests: int


def _table(spark: SparkSession, out: str, stretches: list[Stretch], name: str) -> DataFrame:
    """Rows of one table over several stretches, the position of each row's
    stretch as `version`."""
    parts = [
        spark.read.schema(TABLES[name]).parquet(table_path(f"{out}/{stretch.folder}", name)).withColumn("version", F.lit(i))
        for i, stretch in enumerate(stretches)
    ]
    nothing = spark.createDataFrame([], TABLES[name]).withColumn("version", F.lit(0))
    return reduce(DataFrame.unionByName, parts, nothing)


def stretches_after(spark: SparkSession, out: str, batch_id: int | None) -> list[Stretch]:
    """The stretches that counted after a batch, by seq; none before the first."""
    if batch_id is None or batch_id < 0:
        return []
    rows = spark.read.parquet(table_path(batch_folder(out, batch_id), "stretches")).collect()
    return sorted((Stretch(**row.asDict()) for row in rows), key=lambda stretch: stretch.first)


def _portfolio(spark: SparkSession, p: Portfolio, out: str, stretches: list[Stretch]) -> Portfolio:
    if not stretches:
        return p
    return overlay(p, {name: _table(spark, out, stretches, f"changes_{name}") for name in CHANGED_TABLES})


def portfolio_after(spark: SparkSession, p: Portfolio, out: str, batch_id: int | None) -> Portfolio:
    """The portfolio `p` after all requests up to a batch; `p` itself before the
    first."""
    return _portfolio(spark, p, out, stretches_after(spark, out, batch_id))


def current_portfolio(spark: SparkSession, p: Portfolio, out: str) -> Portfolio:
    """The portfolio `p` after every request applied so far."""
    return portfolio_after(spark, p, out, last_batch(spark, out))


def rows_changed_by(spark: SparkSession, out: str, batch_id: int) -> dict[str, DataFrame]:
    """Per table: every row that a batch may have added, changed or undone, as
    it was before and as it is after."""
    before, after = (set(stretches_after(spark, out, i)) for i in (batch_id - 1, batch_id))
    return {name: _table(spark, out, list(before ^ after), f"changes_{name}").drop("version") for name in CHANGED_TABLES}


def current_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """What became of every request applied so far."""
    stretches = stretches_after(spark, out, last_batch(spark, out))
    return _table(spark, out, stretches, "request_outcomes").drop("version")


def _merged(spark: SparkSession, out: str, folder: str, pair: list[Stretch]) -> Stretch:
    """Two neighbouring stretches as one, written under `folder`."""
    for name in TABLES:
        rows = _table(spark, out, pair, name)
        if name.startswith("changes_"):
            key = FIRST_COLUMN[name.removeprefix("changes_")]
            rows = rows.groupBy(key).agg(F.max_by(F.struct(*TABLES[name].fieldNames()), "version").alias("row")).select("row.*")
        write_table(rows.select(*TABLES[name].fieldNames()), f"{out}/{folder}", name)
    return Stretch(folder, pair[0].first, pair[1].last, pair[0].requests + pair[1].requests)


def apply_batch(spark: SparkSession, p: Portfolio, out: str, batch: DataFrame, batch_id: int, ctx: Context) -> None:
    """Applies the requests of one micro-batch, unless that was done before."""
    folder = batch_folder(out, batch_id)
    if is_complete(spark, folder):
        return
    place = folder.removeprefix(f"{out}/")
    stretches = stretches_after(spark, out, batch_id - 1)
    arrived = cut_lineage(batch.select(*COMMAND_SCHEMA.fieldNames()).dropDuplicates(["seq"]))
    first = arrived.agg(F.min("seq")).first()[0]
    if first is not None:
        reached = [s for s in stretches if s.last >= first]
        known = _table(spark, out, reached, "requests").select("seq")
        fresh = arrived.join(known, "seq", "left_anti")
        first = fresh.agg(F.min("seq")).first()[0]
    if first is not None:
        kept = [s for s in stretches if s.last < first]
        undone = [s for s in stretches if s.last > first]
        requests = cut_lineage(fresh.unionByName(_table(spark, out, undone, "requests").drop("version")))
        run = run_lifecycle(_portfolio(spark, p, out, kept), requests, ctx)
        tables = {"requests": requests, "request_outcomes": run.outcomes, "rejected_requests": run.rejected}
        for name, rows in (tables | {f"changes_{name}": rows for name, rows in run.changes.items()}).items():
            write_table(rows.select(*TABLES[name].fieldNames()), f"{folder}/applied", name)
        last, count = requests.agg(F.max("seq"), F.count(F.lit(1))).first()
        stretches = [*kept, Stretch(f"{place}/applied", min([first, *(s.first for s in undone)]), last, count)]
        while len(stretches) > MOST_STRETCHES:
            i = min(range(len(stretches) - 1), key=lambda i: stretches[i].requests + stretches[i + 1].requests)
            merged = _merged(spark, out, f"{place}/merged-{len(stretches)}", stretches[i : i + 2])
            stretches[i : i + 2] = [merged]
    listed = [dataclasses.astuple(s) for s in stretches]
    write_table(
        spark.createDataFrame(listed, "folder string, first long, last long, requests long").coalesce(1), folder, "stretches"
    )
    mark_complete(spark, folder)


def stream_lifecycle(spark: SparkSession, p: Portfolio, commands: DataFrame, out: str, checkpoint: str,
                     ctx: Context = Context()) -> DataFrame:
    """Applies all requests that have arrived, batch by batch, and returns one
    row per distinct request applied so far. However the stream is split, and
    in whatever order requests arrive, outcomes, ids, tables and audit rows
    equal those of `run_lifecycle` over all of them; `current_portfolio` gives
    the tables. Copies of a request (equal seq) take effect once."""
    out = out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, p, out, batch, batch_id, ctx)

    run_until_caught_up(commands, handle, checkpoint)
    return current_outcomes(spark, out)

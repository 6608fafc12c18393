"""Claim requests admitted or refused as they arrive.

A contract takes a limited number of claims a year, those with the smallest
seqs among the requests that pass every other check. Two streams keep this up,
and the work of a batch does not depend on how many came before:

1. Each batch of requests is looked up in the stored tables and written with what
   does not depend on other requests: the contract, its free places that year,
   and whether the claim type exists.
2. These rows feed a second stream, which keeps the admitted seqs of each
   contract and year as its state. A task first reduces its rows to as many per
   contract and year as there are places, so a group contract with a third of
   all requests costs no more than others.

A request that arrives late may take the place of a later one, whose claim is
then withdrawn. An admitted claim keeps its id, and ids are not given out again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from travel_cover.model import SCHEMAS, Portfolio
from travel_cover.operators import lifecycle as L
from travel_cover.operators.requests import usable_requests
from travel_cover.session import cut_lineage
from travel_cover.sources.tables import is_complete, mark_complete, read_long, write_long, write_table
from travel_cover.streaming.batches import batch_folder, last_batch, run_until_caught_up

#: Places of a contract whose plan has no quota. Its state holds all its claims.
UNLIMITED = 2**31 - 1
REQUEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("contract_id", T.LongType()),
    T.StructField("claim_type_id", T.LongType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("incident_description", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("type_found", T.BooleanType()),
    T.StructField("places", T.LongType()),
])
CANDIDATE = "contract_id long, year int, places long, seq long, claim_type_id long, filing_date date, incident_description string"
CHANGE = CANDIDATE + ", admitted boolean"
CHANGED_CLAIM = T.StructType([
    *SCHEMAS["claims"].fields, T.StructField("seq", T.LongType()), T.StructField("version", T.LongType()),
])


def _first_of_each(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows with the smallest seqs of each contract and year, as many as it
    has places."""
    rows = rows.drop_duplicates("seq").sort_values("seq")
    return rows[rows.groupby(["contract_id", "year"]).cumcount() < rows["places"]]


def _reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in frames:
        yield _first_of_each(rows)


def _admit(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Newly admitted rows of one contract and year, and seqs withdrawn for them."""
    rows = _first_of_each(pd.concat(frames))
    before = set(state.get[0]) if state.exists else set()
    admitted = sorted(before | set(rows["seq"].tolist()))[: int(rows["places"].iloc[0])]
    state.update((admitted,))
    gone = sorted(before - set(admitted))
    yield rows[rows["seq"].isin(set(admitted) - before)].assign(admitted=True)
    if gone:
        withdrawn = pd.DataFrame({"seq": gone}).reindex(columns=rows.columns)
        yield withdrawn.assign(contract_id=key[0], year=key[1], places=rows["places"].iloc[0], admitted=False)


def _look_up(p: Portfolio, batch: DataFrame) -> DataFrame:
    """Usable claim requests with what the stored tables say about them."""
    # Written once: each lookup reads the requests, and parsing them is the larger part of the work.
    rows = L.resolve_claims(p, cut_lineage(usable_requests(batch, "claim")))
    found, active = (F.coalesce(c, F.lit(False)) for c in ("_contract_found", "_contract_active"))
    return rows.select(
        "seq", "contract_id", "claim_type_id", "filing_date", "incident_description",
        F.when(~found, "CONTRACT_NOT_FOUND").when(~active, "CONTRACT_NOT_ACTIVE").alias("reason"),
        F.coalesce("_type_found", F.lit(False)).alias("type_found"),
        F.coalesce(F.greatest(F.col("quota") - F.coalesce("stored_count", F.lit(0)), F.lit(0)), F.lit(UNLIMITED))
        .cast("long").alias("places"),
    )


def _rows(spark: SparkSession, out: str, name: str, schema: T.StructType) -> DataFrame:
    if last_batch(spark, out) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/batches/*/{name}.parquet")


def admitted_claims(spark: SparkSession, out: str) -> DataFrame:
    """The claims of all requests admitted so far, with their seq."""
    changes = _rows(spark, f"{out.rstrip('/')}/claims", "changes_claims", CHANGED_CLAIM)
    latest = changes.groupBy("seq").agg(F.max_by(F.struct(*CHANGED_CLAIM.fieldNames()), "version").alias("row"))
    return latest.select("row.*").filter("claim_id IS NOT NULL").drop("version")


def decisions(spark: SparkSession, out: str) -> DataFrame:
    """Whether each claim request that arrived so far is admitted, or the first
    check that it fails."""
    requests = _rows(spark, f"{out.rstrip('/')}/requests", "requests", REQUEST_SCHEMA).dropDuplicates(["seq"])
    requests = requests.withColumn("year", F.year("filing_date"))
    taken = admitted_claims(spark, out).groupBy("contract_id", F.year("filing_date").alias("year")).agg(
        F.count(F.lit(1)).alias("taken"), F.max("seq").alias("last")
    )
    full = (F.col("places") == 0) | F.coalesce((F.col("taken") >= F.col("places")) & (F.col("last") < F.col("seq")), F.lit(False))
    reason = F.coalesce(
        "reason", F.when(full, "ANNUAL_LIMIT_REACHED").when(~F.col("type_found"), "CLAIM_TYPE_NOT_FOUND")
    )
    return requests.join(taken, ["contract_id", "year"], "left").select(
        "seq", "contract_id", "filing_date", reason.isNull().alias("admitted"), reason.alias("reason")
    )


def stream_claim_admission(spark: SparkSession, p: Portfolio, commands: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Decides all claim requests that have arrived and returns the decision of
    each one so far, also stored as `decisions`. They equal those of
    `admit_claims` over all requests, however the stream is split and in
    whatever order requests arrive; copies of a request take no second place.
    `admitted_claims` gives the claims to store."""
    out = out.rstrip("/")

    def look_up(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{out}/requests", batch_id)
        if not is_complete(spark, folder):
            write_table(_look_up(p, batch).select(*REQUEST_SCHEMA.fieldNames()), folder, "requests")
            mark_complete(spark, folder)

    def store(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{out}/claims", batch_id)
        if is_complete(spark, folder):
            return
        issued = read_long(spark, batch_folder(f"{out}/claims", batch_id - 1), "issued") if batch_id else L.highest_id(p, "claims")
        changes = cut_lineage(batch)
        admitted = L.with_new_ids(changes.filter("admitted"), "claim_id", issued)
        withdrawn = changes.filter("NOT admitted").withColumn("claim_id", F.lit(None).cast("long"))
        claims = admitted.unionByName(withdrawn).withColumns({
            "claim_status": F.lit("under_review"), "version": F.lit(batch_id).cast("long"),
        })
        write_table(claims.select(*CHANGED_CLAIM.fieldNames()), folder, "changes_claims")
        write_long(spark, folder, "issued", issued + changes.filter("admitted").count())
        mark_complete(spark, folder)

    run_until_caught_up(commands, look_up, f"{checkpoint}/requests")
    if last_batch(spark, f"{out}/requests") is not None:
        looked_up = spark.readStream.schema(REQUEST_SCHEMA).parquet(f"{out}/requests/batches/*/requests.parquet")
        candidates = looked_up.filter("reason IS NULL AND type_found AND places > 0").select(
            "contract_id", F.year("filing_date").alias("year"), "places", "seq", "claim_type_id", "filing_date",
            "incident_description",
        )
        changes = candidates.mapInPandas(_reduce, CANDIDATE).groupBy("contract_id", "year").applyInPandasWithState(
            _admit, CHANGE, "seqs array<long>", "update", GroupStateTimeout.NoTimeout
        )
        run_until_caught_up(changes, store, f"{checkpoint}/claims", "update")
    write_table(decisions(spark, out), out, "decisions")
    return spark.read.parquet(f"{out}/decisions.parquet")

"""Batch jobs that write: the history load with quarantine, the nightly
integrity report and the dashboard refresh.

Each job writes into a folder of its own (a fresh subfolder of the output
root) and returns a small summary read back from what it wrote, so the
summary never recomputes the heavy work. Completion markers come last.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travel_cover.functions.joins import look_up
from travel_cover.model import FIRST_COLUMN, FOREIGN_KEYS, TABLE_ORDER, UNIQUE_KEYS, Context, Portfolio
from travel_cover.operators import lifecycle as L
from travel_cover.operators import quality, reports
from travel_cover.session import checkpoint_dir
from travel_cover.session import cut_lineage
from travel_cover.sources.tables import mark_complete, write_table

OUTPUT_SETTING = "travel_cover.output.dir"


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, under the session's
    `travel_cover.output.dir`, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_SETTING, None) or f"{checkpoint_dir(spark).rstrip('/')}/travel_cover-output"
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


# Nightly integrity report ----------------------------------------------------

def check_portfolio_integrity(spark: SparkSession, p: Portfolio, folder: str) -> DataFrame:
    """Writes the detail rows of the row, key and reference checks under
    `folder` and returns violations per (table, kind, rule)."""
    write_table(quality.check_rows(p), folder, "row_violations")
    write_table(quality.check_unique(p), folder, "key_violations")
    write_table(quality.check_foreign_keys(p), folder, "reference_violations")
    mark_complete(spark, folder)
    def written(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}.parquet")

    return quality.integrity_summary(written("row_violations"), written("key_violations"),
                                     written("reference_violations"))


# History load ----------------------------------------------------------------

HISTORY_TABLES = [t for t in TABLE_ORDER if t != "audit_log"]


def _row_reason(table: str) -> Column:
    rules = quality.row_rules(table)
    group = {"NOT_NULL": [], "DOMAIN": [], "CHECK": []}
    for name, cond in rules:
        kind = name.split(":")[0]
        if kind in group:
            group[kind].append(F.coalesce(cond, F.lit(False)))
    reason = F.lit(None).cast("string")
    for kind in ("CHECK", "DOMAIN", "NOT_NULL"):
        if group[kind]:
            reason = F.when(reduce(lambda a, b: a | b, group[kind]), F.lit(kind)).otherwise(reason)
    return reason


def _dedupe(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(kept rows, losing rows) under the table's keys: the row with the
    smallest first column wins every group of equal keys, and one of several
    identical copies."""
    ident = FIRST_COLUMN[table]
    cols = df.columns
    # Written once, so that every use sees the same copy numbers.
    numbered = cut_lineage(df.withColumn("_copy", F.monotonically_increasing_id()))

    def shared(keys: DataFrame, *found: Column) -> DataFrame:
        # Written: usually few, so rows meet them without moving.
        count = F.count(F.lit(1)).alias("_n")
        return cut_lineage(keys.groupBy(keys.columns[0]).agg(count, *found).filter("_n > 1").drop("_n"))

    repeated = shared(numbered.select(ident))
    tagged = numbered.join(repeated, ident, "left_semi").withColumn("_row", F.struct(*cols, "_copy"))
    winners = tagged.groupBy(ident).agg(F.min("_row").alias("_win"))
    losers = tagged.join(winners, ident).filter(F.col("_row") != F.col("_win")).select(*cols)
    kept = numbered.join(repeated, ident, "left_anti").select(*cols).unionByName(winners.select("_win.*").drop("_copy"))
    for key in UNIQUE_KEYS.get(table, []):
        keyed = kept.withColumn("_k", quality.key_expr(table, key))
        heads = shared(keyed.filter(F.col("_k").isNotNull()).select("_k", ident), F.min(ident).alias("_head"))
        marked = keyed.join(heads, "_k", "left")
        lose = F.col("_head").isNotNull() & (F.col(ident) != F.col("_head"))
        losers = losers.unionByName(marked.filter(lose).select(*cols))
        kept = marked.filter(~lose).select(*cols)
    return kept, losers


def load_portfolio_history(spark: SparkSession, p: Portfolio, folder: str, ctx: Context = Context()) -> DataFrame:
    """Validates the exported tables parents first, quarantines every row
    with its first failed check, writes the clean tables and the quarantine,
    logs one audit row per loaded payout, then writes the completion marker.
    Returns rows read, loaded and quarantined per table."""
    loaded: dict[str, DataFrame] = {}
    quarantine = []
    summary = []
    for table in HISTORY_TABLES:
        df = p.table(table)
        ident = FIRST_COLUMN[table]
        checked = df.withColumn("_reason", _row_reason(table))
        bad_rows = checked.filter(F.col("_reason").isNotNull())
        kept, losers = _dedupe(checked.filter(F.col("_reason").isNull()).drop("_reason"), table)
        orphans = []
        for child, column, parent in FOREIGN_KEYS:
            if child != table:
                continue
            parent_ids = loaded[parent].select(F.col(FIRST_COLUMN[parent]).alias(column)).distinct()
            references = kept.filter(F.col(column).isNotNull()).select(ident, column)
            missing = cut_lineage(look_up(
                references, parent_ids, column, "left_anti", df.count(), loaded[parent].count()
            ).select(ident))
            orphans.append(missing)
            kept = kept.join(missing.distinct(), ident, "left_anti")
        write_table(kept, folder, table)
        loaded[table] = spark.read.parquet(f"{folder}/{table}.parquet")
        parts = [bad_rows.select(F.col(ident).alias("row_id"), F.col("_reason").alias("reason")),
                 losers.select(F.col(ident).alias("row_id"), F.lit("DUPLICATE_KEY").alias("reason"))]
        parts += [o.select(F.col(ident).alias("row_id"), F.lit("MISSING_PARENT").alias("reason")) for o in orphans]
        quarantine.append(reduce(DataFrame.unionByName, parts).select(F.lit(table).alias("table_name"), "row_id", "reason"))
        summary.append((table, df))
    write_table(reduce(DataFrame.unionByName, quarantine), folder, "quarantine")
    payouts = loaded["payouts"].withColumn("seq", F.col("payout_id"))
    audit = L.audit_payouts(payouts, ctx)
    audit = L.rank_by_long(audit, "seq", "log_id").select(*p.audit_log.columns)
    write_table(audit, folder, "audit_log")
    mark_complete(spark, folder)
    q = spark.read.parquet(f"{folder}/quarantine.parquet").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_quarantined")
    )
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(t).alias("table_name"), "rows_read")
        for t, df in summary
    ]
    read = reduce(DataFrame.unionByName, counts)
    loaded_counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{folder}/{t}.parquet").agg(F.count(F.lit(1)).alias("rows_loaded"))
        .select(F.lit(t).alias("table_name"), "rows_loaded") for t in HISTORY_TABLES
    ])
    return read.join(loaded_counts, "table_name").join(q, "table_name", "left").select(
        "table_name", "rows_read", "rows_loaded", F.coalesce("rows_quarantined", F.lit(0)).cast("long").alias("rows_quarantined")
    )


# Dashboard refresh -----------------------------------------------------------

DASHBOARD = {
    "portfolio_kpis": reports.portfolio_kpis,
    "monthly_payout_series": reports.monthly_payout_series,
    "claim_type_share": reports.claim_type_share,
    "decisions_by_type": reports.decisions_by_type,
    "premium_vs_payout": reports.premium_vs_payout,
    "active_contracts": reports.active_contracts,
    "pending_claims": reports.pending_claims,
}


def refresh_dashboard(spark: SparkSession, p: Portfolio, folder: str) -> DataFrame:
    """Builds every dashboard dataset from the same stored tables (one
    immutable version), writes each as a table named after it, and returns
    the row count of each written table."""
    p = reports.prepared(p)
    for name, build in DASHBOARD.items():
        write_table(build(p), folder, name)
    mark_complete(spark, folder)
    counts = [
        spark.read.parquet(f"{folder}/{name}.parquet").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("dataset"), "row_count")
        for name in DASHBOARD
    ]
    return reduce(DataFrame.unionByName, counts)


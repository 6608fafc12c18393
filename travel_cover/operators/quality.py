"""Table checks: the declared schema's NOT NULL, length, domain and CHECK
rules, primary and unique keys, the eight references, and lifecycle states
that contradict related rows.

Each check is one scan per table that emits violation rows, so the cost grows
with the table and never with the number of rules. Key groups are found by
aggregation (min id and count per key), never by windows, so one key shared
by a third of a table costs no more than any other. Tables are dealt into as
many partitions as their rows ask for, so a task's memory does not grow with
them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_cover.functions.joins import dealt, look_up
from travel_cover.functions.text import code_points, key_fold
from travel_cover.model import DOMAINS, FIRST_COLUMN, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, UNIQUE_KEYS, Portfolio

TEXT_KEYS = {("regions", "region_name"), ("customers", "national_id"), ("claim_types", "type_name")}


def _check_constraints(table: str) -> list[tuple[str, Column]]:
    """CHECK constraints of one table as (rule column, violated condition)."""
    c = F.col
    rules = {
        "regions": [("premium_multiplier", c("premium_multiplier") <= 0)],
        "plans": [
            ("base_premium_per_person_per_day", c("base_premium_per_person_per_day") <= 0),
            ("max_claims_per_year", c("max_claims_per_year") < 1),
        ],
        "trips": [
            ("num_travelers", c("num_travelers") < 1),
            ("return_date", c("return_date") <= c("departure_date")),
        ],
        "contracts": [("total_premium", c("total_premium") <= 0)],
        "claim_types": [
            ("coverage_percentage", (c("coverage_percentage") < 0) | (c("coverage_percentage") > 100)),
            ("max_coverage_amount", c("max_coverage_amount") <= 0),
        ],
        "assessments": [("approved_amount", c("approved_amount") < 0)],
        "payouts": [("amount", c("amount") <= 0)],
    }
    return rules.get(table, [])


def row_rules(table: str) -> list[tuple[str, Column]]:
    """Every row rule of a table as (rule name, violated condition), in the
    order NOT NULL, DOMAIN, CHECK, LENGTH."""
    out: list[tuple[str, Column]] = []
    for col in NOT_NULL[table]:
        out.append((f"NOT_NULL:{col}", F.col(col).isNull()))
    for col, domain in DOMAINS.get(table, {}).items():
        out.append((f"DOMAIN:{col}", ~F.col(col).isin(*domain)))
    for col, cond in _check_constraints(table):
        out.append((f"CHECK:{col}", cond))
    for col, limit in MAX_LENGTH.get(table, {}).items():
        out.append((f"LENGTH:{col}", code_points(F.col(col)) > limit))
    return out


def _row_violations(df: DataFrame, table: str) -> DataFrame:
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in row_rules(table)]
    broken = F.array_compact(F.array(*flags))
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(FIRST_COLUMN[table]).cast("long").alias("row_id"),
        F.explode(broken).alias("rule"),
    )


def check_rows(p: Portfolio) -> DataFrame:
    """One row per (table, row, broken NOT NULL, LENGTH, DOMAIN or CHECK rule)."""
    parts = [_row_violations(df, name) for name, df in p.tables().items()]
    return reduce(DataFrame.unionByName, parts)


def key_expr(table: str, key: str) -> Column:
    col = F.col(key)
    return key_fold(col) if (table, key) in TEXT_KEYS else col


def unique_keys(table: str) -> list[str]:
    return [FIRST_COLUMN[table], *UNIQUE_KEYS.get(table, [])]


def _id_violations(df: DataFrame, table: str, rows: int) -> DataFrame:
    """Repeated first-column values: every copy beyond one is reported, with
    the value itself as the kept row (one aggregate, no join)."""
    ident = FIRST_COLUMN[table]
    ids = dealt(df.select(F.col(ident).cast("long").alias("_id")).filter("_id IS NOT NULL"), rows, "_id")
    counts = ids.groupBy("_id").agg(F.count(F.lit(1)).alias("_m")).filter(F.col("_m") > 1)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(ident).alias("key_name"),
        F.col("_id").alias("row_id"),
        F.col("_id").alias("kept_id"),
        F.explode(F.array_repeat(F.lit(1), (F.col("_m") - 1).cast("int"))).alias("_one"),
    ).drop("_one")


def _key_violations(df: DataFrame, table: str, key: str, rows: int) -> DataFrame:
    """Every row but the kept one of each group of equal keys. Only groups are
    held in memory, and only the kept row's own copies are counted."""
    if key == FIRST_COLUMN[table]:
        return _id_violations(df, table, rows)
    keyed = dealt(df.select(key_expr(table, key).alias("_k"), F.col(FIRST_COLUMN[table]).cast("long").alias("_id")).filter(
        F.col("_k").isNotNull()
    ), rows, "_k")
    groups = keyed.groupBy("_k").agg(F.min("_id").alias("kept_id"), F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    joined = keyed.join(groups.drop("_size").hint("shuffle_hash"), "_k")
    copies = joined.filter("_id = kept_id").groupBy("_k", "_id", "kept_id").agg(F.count(F.lit(1)).alias("_m")).select(
        "_id", "kept_id", F.explode(F.array_repeat(F.lit(1), (F.col("_m") - 1).cast("int"))).alias("_one")
    )
    others = joined.filter("NOT coalesce(_id = kept_id, false)")
    return others.select("_id", "kept_id").unionByName(copies.drop("_one")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), F.col("_id").alias("row_id"), "kept_id"
    )


def check_unique(p: Portfolio) -> DataFrame:
    """Rows breaking a primary or unique key; the smallest id in each group of
    equal keys is kept and every other row is reported."""
    parts = []
    for name, df in p.tables().items():
        rows = df.count()
        parts += [_key_violations(df, name, key, rows) for key in unique_keys(name)]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(p: Portfolio) -> DataFrame:
    """Rows whose non-null reference matches no parent row."""
    parts = []
    sizes = {name: df.count() for name, df in p.tables().items()}
    for child, column, parent in FOREIGN_KEYS:
        parent_ids = p.table(parent).select(F.col(FIRST_COLUMN[parent]).alias(column))
        references = p.table(child).filter(F.col(column).isNotNull()).select(
            F.col(FIRST_COLUMN[child]).cast("long").alias("row_id"), column
        )
        orphans = look_up(references, parent_ids, column, "left_anti", sizes[child], sizes[parent])
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                "row_id",
                F.lit(column).alias("fk_column"),
                F.col(column).cast("long").alias("missing_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def lifecycle_consistency_check(p: Portfolio) -> DataFrame:
    """Stored rows whose lifecycle state contradicts related rows."""
    sizes = {name: p.table(name).count() for name in ("trips", "contracts", "claims", "assessments", "payouts")}
    largest = max(sizes["claims"], sizes["assessments"], sizes["payouts"])

    def by_claim(df: DataFrame) -> DataFrame:
        return dealt(df, largest, "claim_id")

    claims = p.claims.select("claim_id", "contract_id", "filing_date", "claim_status")
    result, approved = F.col("result"), F.col("result") == "approved"
    per_claim = by_claim(p.assessments.select("claim_id", "result", "approved_amount")).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("n_assessments"),
        F.count(result).alias("n_results"),
        F.count_if(approved).alias("n_approved"),
        F.count_if(result == "rejected").alias("n_rejected"),
        F.min(F.when(approved, F.col("approved_amount"))).alias("least_approved"),
        F.max(F.when(approved, F.col("approved_amount"))).alias("most_approved"),
    )
    claim_view = by_claim(claims.select("claim_id", "claim_status")).join(per_claim.hint("shuffle_hash"), "claim_id", "left")

    def rules(df: DataFrame, table: str, ident: str, broken: dict[str, Column]) -> DataFrame:
        names = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in broken.items()]))
        return df.select(F.explode(names).alias("rule"), F.lit(table).alias("table_name"), F.col(ident).alias("record_id"))

    decided = F.col("claim_status").isin("approved", "rejected")
    agreeing = F.when(F.col("claim_status") == "approved", F.col("n_approved")).otherwise(F.col("n_rejected"))
    of_claims = rules(claim_view, "claims", "claim_id", {
        "CLAIM_DECIDED_NO_ASSESSMENT": decided & F.col("n_assessments").isNull(),
        "CLAIM_OPEN_ASSESSED": F.col("claim_status").isin("pending", "under_review") & F.col("n_assessments").isNotNull(),
        "RESULT_MISMATCH": decided & (F.col("n_results") > agreeing),
    })
    signed = p.contracts.select("contract_id", "sign_date")
    before_signing = rules(
        look_up(claims.select("claim_id", "contract_id", "filing_date"), signed, "contract_id", "inner",
                sizes["claims"], sizes["contracts"]),
        "claims", "claim_id", {"CLAIM_BEFORE_SIGNING": F.col("filing_date") < F.col("sign_date")},
    )
    approvals = p.assessments.filter(approved & (F.col("approved_amount") > 0)).select("assessment_id", "claim_id")
    approval_no_payout = rules(
        by_claim(approvals).join(by_claim(p.payouts.select("claim_id")).hint("shuffle_hash"), "claim_id", "left_anti"),
        "assessments", "assessment_id", {"APPROVAL_WITHOUT_PAYOUT": F.lit(True)},
    )
    has_approval = F.coalesce(F.col("n_approved") > 0, F.lit(False))
    of_payouts = rules(
        by_claim(p.payouts.select("payout_id", "claim_id", "amount")).join(claim_view.hint("shuffle_hash"), "claim_id"),
        "payouts", "payout_id", {
            "PAYOUT_WITHOUT_APPROVAL": ~has_approval,
            "PAYOUT_AMOUNT_DIFFERS": has_approval & (
                (F.col("least_approved") != F.col("amount")) | (F.col("most_approved") != F.col("amount"))
            ),
        },
    )
    closed = p.trips.filter(F.col("trip_status").isin("completed", "cancelled")).select("trip_id")
    active = p.contracts.filter(F.col("contract_status") == "active").select("contract_id", "trip_id")
    open_on_closed = rules(
        look_up(active, closed, "trip_id", "left_semi", sizes["contracts"], sizes["trips"]),
        "contracts", "contract_id", {"CONTRACT_OPEN_ON_CLOSED_TRIP": F.lit(True)},
    )
    parts = [of_claims, before_signing, approval_no_payout, of_payouts, open_on_closed]
    found = reduce(DataFrame.unionByName, parts)
    return dealt(found, largest, "record_id").distinct()


def integrity_summary(rows: DataFrame, unique: DataFrame, refs: DataFrame) -> DataFrame:
    """Violation counts per (table, kind, rule) from the three detail sets."""
    tagged = (
        rows.select("table_name", F.lit("row").alias("kind"), "rule")
        .unionByName(unique.select("table_name", F.lit("unique").alias("kind"),
                                   F.concat(F.lit("UNIQUE:"), "key_name").alias("rule")))
        .unionByName(refs.select("table_name", F.lit("reference").alias("kind"),
                                 F.concat(F.lit("FK:"), "fk_column").alias("rule")))
    )
    return tagged.groupBy("table_name", "kind", "rule").agg(F.count(F.lit(1)).alias("violations"))

"""Intake of the raw request stream.

Requests arrive as typed into forms: dates in several formats, counts spelled
out, amounts with separators, stray blanks and tabs. `normalize_requests`
turns them into typed values and names the first field that cannot be
parsed; `intake_requests` counts redelivered copies once and splits usable
requests from rejected ones; `check_intake` applies the web forms' extra
rules when a caller opts into them.

Redelivered copies share a seq, so one aggregate per seq removes them; it is
partially aggregated on the map side, so a request copied many times costs
no more than one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travel_cover.functions.parse import iso_date, plain_amount, whole_number
from travel_cover.functions.text import is_blank, strip_ws
from travel_cover.model import COMMAND_SCHEMA, REQUEST_KINDS, REQUIRED_FIELDS

TEXT_COLUMNS = [f.name for f in COMMAND_SCHEMA.fields if f.dataType.typeName() == "string"]
NULL_WHEN_EMPTY = ("email", "address", "incident_description", "assessor_note")
LOWERED = ("result", "trip_status")
PARSED = ("date_of_birth", "departure_date", "return_date", "num_travelers", "approved_amount")

NORMALIZED_COLUMNS = [
    "seq", "kind", "received_at", "request_date", "full_name", "date_of_birth", "national_id", "phone", "email",
    "address", "destination", "region_id", "departure_date", "return_date", "num_travelers", "customer_id",
    "trip_id", "plan_id", "contract_id", "claim_type_id", "incident_description", "claim_id", "result",
    "approved_amount", "assessor_note", "trip_status", "confirmed", "parse_error",
]


def distinct_requests(commands: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies are identical, so any one stands
    for all."""
    return commands.dropDuplicates(["seq"])


def request_day(df: DataFrame) -> Column:
    """The business day of a request: its request_date, else the UTC
    calendar date it was received."""
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    wall_clock_utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))
    return F.coalesce(F.col("request_date"), F.to_date(wall_clock_utc))


def normalize_requests(commands: DataFrame) -> DataFrame:
    """Typed, trimmed request values and the first unparseable field."""
    rows = distinct_requests(commands)
    stripped = {c: strip_ws(F.col(c)) for c in TEXT_COLUMNS}
    for c in NULL_WHEN_EMPTY:
        stripped[c] = F.when(F.length(stripped[c]) > 0, stripped[c])
    for c in LOWERED:
        stripped[c] = F.lower(stripped[c])
    rejected = stripped["result"] == "rejected"
    parsed = {
        "date_of_birth": iso_date(stripped["date_of_birth"]),
        "departure_date": iso_date(stripped["departure_date"]),
        "return_date": iso_date(stripped["return_date"]),
        "num_travelers": whole_number(stripped["num_travelers"]),
        "approved_amount": F.when(
            F.coalesce(rejected, F.lit(False)), F.lit(0).cast("decimal(10,2)")
        ).otherwise(plain_amount(stripped["approved_amount"])),
    }
    failed = [
        F.when(stripped[c].isNotNull() & parsed[c].isNull(), F.lit(c)) for c in PARSED
    ]
    values = {**{c: F.col(c) for c in NORMALIZED_COLUMNS if c not in stripped and c != "parse_error"}, **stripped, **parsed}
    values["parse_error"] = F.coalesce(*failed)
    return rows.select(*[values[c].alias(c) for c in NORMALIZED_COLUMNS])


def _missing(kind: str) -> Column:
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(True)) for c in REQUIRED_FIELDS[kind]], F.lit(False))


def intake(normalized: DataFrame) -> DataFrame:
    """Normalised requests with status, reason and request_day."""
    kind = F.col("kind")
    missing = F.lit(False)
    for k in REQUIRED_FIELDS:
        missing = F.when(kind == k, _missing(k)).otherwise(missing)
    reason = (
        F.when(~F.coalesce(kind.isin(*REQUEST_KINDS), F.lit(False)), F.lit("BAD_KIND"))
        .when(F.col("parse_error").isNotNull(), F.lit("BAD_VALUE"))
        .when(missing, F.lit("MISSING_FIELD"))
    )
    return normalized.select(
        "*",
        F.when(reason.isNull(), F.lit("usable")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        request_day(normalized).alias("request_day"),
    )


def intake_requests(commands: DataFrame) -> DataFrame:
    """Per distinct seq: usable or rejected with a reason, and request_day."""
    return intake(normalize_requests(commands)).select("seq", "kind", "status", "reason", "request_day")


def usable_requests(commands: DataFrame, kind: str | None = None) -> DataFrame:
    """Normalised usable requests (optionally of one kind) with request_day."""
    rows = intake(normalize_requests(commands)).filter(F.col("status") == "usable")
    if kind is not None:
        rows = rows.filter(F.col("kind") == kind)
    return rows.drop("status", "reason")


EARLIEST_BIRTH = dt.date(1924, 1, 1)


def check_intake(commands: DataFrame) -> DataFrame:
    """The web forms' extra rules for enroll, trip, booking, claim and assess
    requests that parsed cleanly; the first failure is the reason."""
    rows = normalize_requests(commands).filter(
        F.col("parse_error").isNull() & F.col("kind").isin("enroll", "trip", "booking", "claim", "assess")
    )
    day = request_day(rows)
    kind = F.col("kind")
    blank_person = is_blank(F.col("full_name")) | is_blank(F.col("national_id")) | is_blank(F.col("phone"))
    dob = F.col("date_of_birth")
    travelers = F.col("num_travelers")
    dep, ret = F.col("departure_date"), F.col("return_date")
    enroll = (
        F.when(blank_person, "BLANK_REQUIRED")
        .when(dob.isNull() | (dob < F.lit(EARLIEST_BIRTH)) | (dob > day), "BIRTH_DATE_RANGE")
    )
    trip = (
        F.when(is_blank(F.col("destination")), "BLANK_REQUIRED")
        .when(travelers.isNull() | (travelers < 1) | (travelers > 50), "TRAVELERS_RANGE")
        .when(dep.isNull() | (dep < day), "DEPARTURE_PAST")
        .when(ret.isNull() | (ret <= dep), "RETURN_NOT_AFTER")
    )
    claim = F.when(is_blank(F.col("incident_description")), "BLANK_REQUIRED")
    assess = F.when(is_blank(F.col("assessor_note")), "BLANK_REQUIRED")
    reason = (
        F.when(kind == "enroll", enroll)
        .when(kind.isin("trip", "booking"), trip)
        .when(kind == "claim", claim)
        .otherwise(assess)
    )
    return rows.select("seq", "kind", reason.isNull().alias("passed"), reason.alias("reason"))

"""Data model of the travel-insurance portfolio.

Declared schemas of the ten stored tables and of the raw request stream, the
constraint declarations the quality checks enforce, and the small value types
(`Portfolio`, `Context`) that every operator passes around.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "regions": _schema(
        ("region_id", T.LongType()),
        ("region_name", T.StringType()),
        ("premium_multiplier", T.DecimalType(4, 2)),
        ("description", T.StringType()),
    ),
    "plans": _schema(
        ("plan_id", T.LongType()),
        ("plan_name", T.StringType()),
        ("description", T.StringType()),
        ("base_premium_per_person_per_day", MONEY),
        ("max_claims_per_year", T.IntegerType()),
        ("is_active", T.BooleanType()),
    ),
    "claim_types": _schema(
        ("claim_type_id", T.LongType()),
        ("type_name", T.StringType()),
        ("description", T.StringType()),
        ("coverage_percentage", T.DecimalType(5, 2)),
        ("max_coverage_amount", MONEY),
    ),
    "customers": _schema(
        ("customer_id", T.LongType()),
        ("full_name", T.StringType()),
        ("date_of_birth", T.DateType()),
        ("national_id", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("address", T.StringType()),
    ),
    "trips": _schema(
        ("trip_id", T.LongType()),
        ("destination", T.StringType()),
        ("region_id", T.LongType()),
        ("departure_date", T.DateType()),
        ("return_date", T.DateType()),
        ("num_travelers", T.IntegerType()),
        ("trip_status", T.StringType()),
    ),
    "contracts": _schema(
        ("contract_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("trip_id", T.LongType()),
        ("plan_id", T.LongType()),
        ("sign_date", T.DateType()),
        ("total_premium", MONEY),
        ("contract_status", T.StringType()),
    ),
    "claims": _schema(
        ("claim_id", T.LongType()),
        ("contract_id", T.LongType()),
        ("claim_type_id", T.LongType()),
        ("filing_date", T.DateType()),
        ("incident_description", T.StringType()),
        ("claim_status", T.StringType()),
    ),
    "assessments": _schema(
        ("assessment_id", T.LongType()),
        ("claim_id", T.LongType()),
        ("assessment_date", T.DateType()),
        ("assessor_note", T.StringType()),
        ("result", T.StringType()),
        ("approved_amount", MONEY),
    ),
    "payouts": _schema(
        ("payout_id", T.LongType()),
        ("claim_id", T.LongType()),
        ("amount", MONEY),
        ("payout_date", T.DateType()),
        ("payment_method", T.StringType()),
    ),
    "audit_log": _schema(
        ("log_id", T.LongType()),
        ("table_name", T.StringType()),
        ("action", T.StringType()),
        ("record_id", T.LongType()),
        ("db_user", T.StringType()),
        ("changed_at", T.TimestampNTZType()),
        ("old_status", T.StringType()),
        ("new_status", T.StringType()),
        ("note", T.StringType()),
    ),
}

COMMAND_SCHEMA = _schema(
    ("seq", T.LongType()),
    ("kind", T.StringType()),
    ("received_at", T.TimestampType()),
    ("request_date", T.DateType()),
    ("full_name", T.StringType()),
    ("date_of_birth", T.StringType()),
    ("national_id", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("address", T.StringType()),
    ("destination", T.StringType()),
    ("region_id", T.LongType()),
    ("departure_date", T.StringType()),
    ("return_date", T.StringType()),
    ("num_travelers", T.StringType()),
    ("customer_id", T.LongType()),
    ("trip_id", T.LongType()),
    ("plan_id", T.LongType()),
    ("contract_id", T.LongType()),
    ("claim_type_id", T.LongType()),
    ("incident_description", T.StringType()),
    ("claim_id", T.LongType()),
    ("result", T.StringType()),
    ("approved_amount", T.StringType()),
    ("assessor_note", T.StringType()),
    ("trip_status", T.StringType()),
    ("confirmed", T.BooleanType()),
)

# Parents first: the order in which a history load validates references.
TABLE_ORDER = [
    "regions",
    "plans",
    "claim_types",
    "customers",
    "trips",
    "contracts",
    "claims",
    "assessments",
    "payouts",
    "audit_log",
]

DIMENSIONS = ("regions", "plans", "claim_types")

# Declared NOT NULL columns of each table (every column not listed may be null).
NOT_NULL: dict[str, list[str]] = {
    "regions": ["region_id", "region_name", "premium_multiplier"],
    "plans": ["plan_id", "plan_name", "base_premium_per_person_per_day", "max_claims_per_year", "is_active"],
    "claim_types": ["claim_type_id", "type_name", "coverage_percentage", "max_coverage_amount"],
    "customers": ["customer_id", "full_name", "date_of_birth", "national_id", "phone"],
    "trips": ["trip_id", "destination", "region_id", "departure_date", "return_date", "num_travelers", "trip_status"],
    "contracts": ["contract_id", "customer_id", "trip_id", "plan_id", "sign_date", "total_premium", "contract_status"],
    "claims": ["claim_id", "contract_id", "claim_type_id", "filing_date", "claim_status"],
    "assessments": ["assessment_id", "claim_id", "assessment_date", "result", "approved_amount"],
    "payouts": ["payout_id", "claim_id", "amount", "payout_date", "payment_method"],
    "audit_log": ["log_id", "table_name", "action", "record_id", "db_user", "changed_at"],
}

# Declared maximum text lengths, in Unicode code points.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "regions": {"region_name": 100},
    "plans": {"plan_name": 100},
    "claim_types": {"type_name": 100},
    "customers": {"full_name": 100, "national_id": 20, "phone": 15, "email": 100},
    "trips": {"destination": 200},
    "audit_log": {"table_name": 50, "db_user": 100, "old_status": 50, "new_status": 50, "note": 255},
}

TRIP_STATUSES = ("upcoming", "ongoing", "completed", "cancelled")
OPEN_TRIP_STATUSES = ("upcoming", "ongoing")
CONTRACT_STATUSES = ("active", "expired", "cancelled")
CLAIM_STATUSES = ("pending", "under_review", "approved", "rejected")
OPEN_CLAIM_STATUSES = ("pending", "under_review")
RESULTS = ("approved", "rejected")
PAYMENT_METHODS = ("bank_transfer", "cash", "e_wallet")
AUDIT_ACTIONS = ("INSERT", "UPDATE", "DELETE")

# Enumerated columns and their exact lower-case (or upper-case for actions) domains.
DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "trips": {"trip_status": TRIP_STATUSES},
    "contracts": {"contract_status": CONTRACT_STATUSES},
    "claims": {"claim_status": CLAIM_STATUSES},
    "assessments": {"result": RESULTS},
    "payouts": {"payment_method": PAYMENT_METHODS},
    "audit_log": {"action": AUDIT_ACTIONS},
}

# Unique keys besides each table's first column; text keys compare ignoring case,
# accents and trailing blanks.
UNIQUE_KEYS: dict[str, list[str]] = {
    "regions": ["region_name"],
    "customers": ["national_id"],
    "contracts": ["trip_id"],
    "claim_types": ["type_name"],
    "assessments": ["claim_id"],
    "payouts": ["claim_id"],
}

# The eight declared references: (child table, column, parent table).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("trips", "region_id", "regions"),
    ("contracts", "customer_id", "customers"),
    ("contracts", "trip_id", "trips"),
    ("contracts", "plan_id", "plans"),
    ("claims", "contract_id", "contracts"),
    ("claims", "claim_type_id", "claim_types"),
    ("assessments", "claim_id", "claims"),
    ("payouts", "claim_id", "claims"),
]

REQUEST_KINDS = ("enroll", "trip", "contract", "booking", "claim", "assess", "trip_status")

# Fields each request kind needs before any business rule can look at it.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "enroll": ["full_name", "date_of_birth", "national_id", "phone"],
    "trip": ["destination", "region_id", "departure_date", "return_date", "num_travelers"],
    "booking": [
        "destination", "region_id", "departure_date", "return_date", "num_travelers", "customer_id", "plan_id",
    ],
    "contract": ["customer_id", "trip_id", "plan_id"],
    "claim": ["contract_id", "claim_type_id"],
    "assess": ["claim_id", "result"],
    "trip_status": ["trip_id", "trip_status"],
}

FIRST_COLUMN = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

EXTRACT_DAY = dt.date(2026, 5, 1)


@dataclasses.dataclass(frozen=True)
class Context:
    """Run parameters that replace the database's clock and session user.

    `as_of` is the business day of a run (a request's own `request_date` wins),
    `now` stamps audit rows, and `actor` is recorded as the audit user.
    """

    as_of: dt.date = EXTRACT_DAY
    now: dt.datetime = dt.datetime(2026, 5, 1, 0, 0, 0)
    actor: str = "lifecycle_job"


@dataclasses.dataclass(frozen=True)
class Portfolio:
    """The ten stored tables of one portfolio version, as DataFrames.

    `highest_ids` (table_name, highest_id) keeps ids that were issued to rows
    removed since, so that they are not issued again.
    """

    regions: DataFrame
    plans: DataFrame
    claim_types: DataFrame
    customers: DataFrame
    trips: DataFrame
    contracts: DataFrame
    claims: DataFrame
    assessments: DataFrame
    payouts: DataFrame
    audit_log: DataFrame
    highest_ids: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Portfolio":
        return dataclasses.replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_ORDER}

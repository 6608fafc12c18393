"""A one-request-at-a-time model of the lifecycle rules, written directly
from the rules' statements, used to check the set-based Spark operators.

It takes already-normalised usable requests (pandas rows) and the stored
tables (pandas frames) and returns {seq: (outcome, reason, new_id)}.
"""

from __future__ import annotations

import datetime as dt
import decimal
import unicodedata

import pandas as pd

OPEN_TRIP = {"upcoming", "ongoing"}
CLOSED_TRIP = {"completed", "cancelled"}
MAX_MONEY = decimal.Decimal("99999999.99")


def fold_key(text: str) -> str:
    """Equality ignoring case, accents and trailing blanks."""
    text = text.rstrip(" ")
    text = text.replace("đ", "d").replace("Đ", "D")
    base = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    return base.casefold()


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _date(v):
    v = _none(v)
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def premium(rate, travelers, days, multiplier):
    if rate is None or travelers is None or days is None or multiplier is None:
        return None, False
    exact = decimal.Decimal(rate) * travelers * days * decimal.Decimal(multiplier)
    rounded = exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    if rounded > MAX_MONEY:
        return None, True
    return rounded, False


class SerialPortfolio:
    def __init__(self, tables: dict[str, pd.DataFrame]):
        self.regions = {int(r.region_id): r.premium_multiplier for r in tables["regions"].itertuples()}
        self.plans = {
            int(r.plan_id): (bool(r.is_active), r.base_premium_per_person_per_day, _none(r.max_claims_per_year))
            for r in tables["plans"].itertuples()
        }
        self.types = {int(r.claim_type_id) for r in tables["claim_types"].itertuples()}
        cust = tables["customers"]
        self.customers = {int(x) for x in cust.customer_id.dropna()}
        self.national_keys = {fold_key(x) for x in cust.national_id.dropna()}
        self.trips = {
            int(r.trip_id): {
                "status": r.trip_status, "dep": _date(r.departure_date), "ret": _date(r.return_date),
                "n": _none(r.num_travelers), "region": _none(r.region_id),
            }
            for r in tables["trips"].itertuples()
        }
        self.contracts = {
            int(r.contract_id): {"trip": _none(r.trip_id), "plan": _none(r.plan_id), "status": r.contract_status}
            for r in tables["contracts"].itertuples()
        }
        self.insured = {int(t) for t in tables["contracts"].trip_id.dropna()}
        self.contract_of_trip = {}
        for cid, c in self.contracts.items():
            if c["trip"] is not None:
                self.contract_of_trip.setdefault(int(c["trip"]), []).append(cid)
        self.claims = {int(r.claim_id): {"status": r.claim_status} for r in tables["claims"].itertuples()}
        self.counts: dict[tuple[int, int], int] = {}
        for r in tables["claims"].itertuples():
            if _none(r.contract_id) is not None and _date(r.filing_date) is not None:
                key = (int(r.contract_id), _date(r.filing_date).year)
                self.counts[key] = self.counts.get(key, 0) + 1
        self.decided = {int(x) for x in tables["assessments"].claim_id.dropna()} | {
            int(x) for x in tables["payouts"].claim_id.dropna()
        }
        self.next = {
            t: int(tables[t][c].max() or 0)
            for t, c in [("customers", "customer_id"), ("trips", "trip_id"), ("contracts", "contract_id"),
                         ("claims", "claim_id"), ("assessments", "assessment_id"), ("payouts", "payout_id")]
        }

    def _new(self, table):
        self.next[table] += 1
        return self.next[table]

    def enroll(self, r):
        if (len(r.full_name or "") > 100 or len(_none(r.email) or "") > 100 or len(r.national_id) > 20
                or len(r.phone) > 15):
            return "TOO_LONG", None
        key = fold_key(r.national_id)
        if key in self.national_keys:
            return "DUPLICATE_NATIONAL_ID", None
        self.national_keys.add(key)
        cid = self._new("customers")
        self.customers.add(cid)
        return None, cid

    def _trip_reason(self, r):
        if len(r.destination) > 200:
            return "TOO_LONG"
        if int(r.region_id) not in self.regions:
            return "REGION_NOT_FOUND"
        if r.num_travelers < 1:
            return "TRAVELERS_BELOW_ONE"
        if _date(r.return_date) <= _date(r.departure_date):
            return "RETURN_NOT_AFTER_DEPARTURE"
        return None

    def add_trip(self, r):
        tid = self._new("trips")
        self.trips[tid] = {"status": "upcoming", "dep": _date(r.departure_date), "ret": _date(r.return_date),
                           "n": int(r.num_travelers), "region": int(r.region_id)}
        return tid

    def trip(self, r):
        reason = self._trip_reason(r)
        if reason:
            return reason, None
        return None, self.add_trip(r)

    def contract(self, customer_id, trip_id, plan_id, day):
        plan = self.plans.get(int(plan_id))
        if plan is None:
            return "PLAN_NOT_FOUND", None
        if not plan[0]:
            return "PLAN_INACTIVE", None
        trip = self.trips.get(int(trip_id))
        if trip is None:
            return "TRIP_NOT_FOUND", None
        if trip["status"] != "upcoming":
            return "TRIP_NOT_UPCOMING", None
        if trip["dep"] <= day:
            return "DEPARTURE_NOT_FUTURE", None
        mult = self.regions.get(trip["region"]) if trip["region"] is not None else None
        days = (trip["ret"] - trip["dep"]).days
        value, over = premium(plan[1], trip["n"], days, mult)
        if over:
            return "PREMIUM_OUT_OF_RANGE", None
        if value is None:
            return "PREMIUM_UNAVAILABLE", None
        if value <= 0:
            return "PREMIUM_NOT_POSITIVE", None
        if int(trip_id) in self.insured:
            return "TRIP_ALREADY_INSURED", None
        if int(customer_id) not in self.customers:
            return "CUSTOMER_NOT_FOUND", None
        cid = self._new("contracts")
        self.contracts[cid] = {"trip": int(trip_id), "plan": int(plan_id), "status": "active"}
        self.insured.add(int(trip_id))
        self.contract_of_trip.setdefault(int(trip_id), []).append(cid)
        return None, cid

    def booking(self, r, day):
        if r.confirmed is not True:
            return "NOT_CONFIRMED", None, None
        reason = self._trip_reason(r)
        if reason:
            return reason, None, None
        tid = self.add_trip(r)
        reason, cid = self.contract(r.customer_id, tid, r.plan_id, day)
        return reason, tid, cid

    def claim(self, r, day):
        c = self.contracts.get(int(r.contract_id))
        if c is None:
            return "CONTRACT_NOT_FOUND", None
        if c["status"] != "active":
            return "CONTRACT_NOT_ACTIVE", None
        plan = self.plans.get(int(c["plan"])) if c["plan"] is not None else None
        quota = plan[2] if plan else None
        key = (int(r.contract_id), day.year)
        if quota is not None and self.counts.get(key, 0) >= quota:
            return "ANNUAL_LIMIT_REACHED", None
        if int(r.claim_type_id) not in self.types:
            return "CLAIM_TYPE_NOT_FOUND", None
        self.counts[key] = self.counts.get(key, 0) + 1
        cid = self._new("claims")
        self.claims[cid] = {"status": "under_review"}
        return None, cid

    def assess(self, r):
        if r.result not in ("approved", "rejected"):
            return "INVALID_RESULT", None
        claim = self.claims.get(int(r.claim_id))
        if claim is None:
            return "CLAIM_NOT_FOUND", None
        if claim["status"] not in ("pending", "under_review") or int(r.claim_id) in self.decided:
            return "ALREADY_ASSESSED", None
        amount = _none(r.approved_amount)
        if r.result == "approved" and (amount is None or amount < 0):
            return "AMOUNT_INVALID", None
        if r.result == "approved" and amount == 0:
            return "PAYOUT_NOT_POSITIVE", None
        aid = self._new("assessments")
        self.decided.add(int(r.claim_id))
        claim["status"] = r.result
        if r.result == "approved":
            self._new("payouts")
        return None, aid

    def trip_status(self, r):
        if r.trip_status not in OPEN_TRIP | CLOSED_TRIP:
            return "INVALID_STATUS", None
        trip = self.trips.get(int(r.trip_id))
        if trip is None:
            return "TRIP_NOT_FOUND", None
        before = trip["status"]
        trip["status"] = r.trip_status
        if before in OPEN_TRIP and r.trip_status in CLOSED_TRIP:
            for cid in self.contract_of_trip.get(int(r.trip_id), []):
                if self.contracts[cid]["status"] == "active":
                    self.contracts[cid]["status"] = "expired" if r.trip_status == "completed" else "cancelled"
        return None, None


def run_serial(tables: dict[str, pd.DataFrame], usable: pd.DataFrame) -> dict[int, tuple]:
    """Apply usable requests one at a time in seq order."""
    state = SerialPortfolio(tables)
    out = {}
    for r in usable.sort_values("seq").itertuples():
        day = _date(r.request_day)
        k = r.kind
        if k == "enroll":
            reason, new_id = state.enroll(r)
        elif k == "trip":
            reason, new_id = state.trip(r)
        elif k == "booking":
            reason, _, new_id = state.booking(r, day)
        elif k == "contract":
            reason, new_id = state.contract(r.customer_id, r.trip_id, r.plan_id, day)
        elif k == "claim":
            reason, new_id = state.claim(r, day)
        elif k == "assess":
            reason, new_id = state.assess(r)
        else:
            reason, new_id = state.trip_status(r)
        out[int(r.seq)] = ("accepted" if reason is None else "rejected", reason, new_id if reason is None else None)
    return out


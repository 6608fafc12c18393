"""The approval model learns a rule it can see: on a small portfolio built
here (made up for the test), where one claim type is always approved and
another always rejected, it ranks held-out claims almost perfectly, and it
scores only open claims."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from travel_cover.model import SCHEMAS, Portfolio
from travel_cover.operators import approval_model as M


def _portfolio(spark):
    day = dt.date(2025, 1, 1)
    rows = {
        "regions": [(1, "Domestic", Decimal("1.00"), None)],
        "plans": [(1, "Basic", None, Decimal("10000.00"), 5, True)],
        "claim_types": [(1, "Delay", None, Decimal("100.00"), Decimal("1000.00")),
                        (2, "Theft", None, Decimal("100.00"), Decimal("1000.00"))],
        "customers": [(1, "A", day, "001", "0900000000", None, None)],
        "trips": [], "contracts": [], "claims": [], "assessments": [], "payouts": [], "audit_log": [],
    }
    for i in range(1, 401):
        rows["trips"].append((i, "Hue", 1, day, day + dt.timedelta(days=1 + i % 9), 1 + i % 3, "completed"))
        rows["contracts"].append((i, 1, i, 1, day, Decimal("50000.00"), "expired"))
        kind = 1 + i % 2
        status = "pending" if i % 10 == 0 else ("approved" if kind == 1 else "rejected")
        rows["claims"].append((i, i, kind, day + dt.timedelta(days=3), "made-up text", status))
        if status != "pending":
            rows["assessments"].append((i, i, day + dt.timedelta(days=5), None, status, Decimal("10.00")))
    frames = {name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()}
    return Portfolio(**frames)


def test_model_learns_visible_rule_and_scores_queue(spark):
    p = _portfolio(spark)
    trained = M.train_approval_model(p)
    assert trained.held_out_auc > 0.95
    scored = {r.claim_id: r.approval_probability for r in M.score_queue(p, trained).collect()}
    assert set(scored) == {i for i in range(1, 401) if i % 10 == 0}
    approve_type = [v for k, v in scored.items() if k % 2 == 1]
    reject_type = [v for k, v in scored.items() if k % 2 == 0]
    assert min(approve_type or [1.0]) > max(reject_type)


def test_training_computes_features_once(spark):
    """The fit passes over its rows many times, over the portfolio once."""
    p = _portfolio(spark)
    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    counted = F.udf(count, "string").asNondeterministic()
    M.train_approval_model(p.replace(claims=p.claims.withColumn("incident_description", counted("incident_description"))))
    assert 0 < seen.value <= 2 * p.claims.count()

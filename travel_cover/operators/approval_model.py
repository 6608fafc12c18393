"""Approval likelihood of open claims, learned from assessed ones.

Features describe what an assessor sees when a claim arrives: the claim
type, the plan and destination region, trip length and party size, the
premium paid, when the claim was filed relative to signing and departure,
how long the description is, and how many claims the contract has in the
claim's filing year (an aggregate, so a group contract with a tenth of all
claims is counted with map-side partial sums rather than in one window).
Labels come from the stored assessments (approved or not).

Training is Spark MLlib's logistic regression, whose gradient steps are
distributed tree-aggregates, so it runs over all assessed claims without
collecting them. Claims are split into training and held-out sets by a
hash of their id, so the split is reproducible and needs no shuffle.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.model import OPEN_CLAIM_STATUSES, Portfolio
from travel_cover.session import cut_lineage

CATEGORICAL = ["claim_type_id", "plan_id", "region_id"]
NUMERIC = [
    "trip_days", "num_travelers", "log_premium", "days_after_signing", "days_after_departure",
    "description_length", "claims_that_year",
]
HELD_OUT_BUCKETS = 5  # one bucket in five is held out


@dataclasses.dataclass(frozen=True)
class ApprovalModel:
    model: PipelineModel
    held_out_auc: float


def claim_features(p: Portfolio) -> DataFrame:
    """One feature row per stored claim whose contract and trip exist."""
    contracts = p.contracts.select("contract_id", "trip_id", "plan_id", "sign_date", "total_premium")
    trips = p.trips.select("trip_id", "region_id", "departure_date", "return_date", "num_travelers")
    claims = p.claims.select(
        "claim_id", "contract_id", "claim_type_id", "filing_date", "claim_status",
        F.coalesce(F.char_length("incident_description"), F.lit(0)).cast("double").alias("description_length"),
        F.year("filing_date").alias("_year"),
    )
    per_year = claims.groupBy("contract_id", "_year").agg(F.count(F.lit(1)).alias("claims_that_year"))
    rows = claims.join(per_year, ["contract_id", "_year"]).join(contracts, "contract_id").join(trips, "trip_id")
    return rows.select(
        "claim_id", "contract_id", "claim_type_id", "plan_id", "region_id", "filing_date", "claim_status",
        F.datediff("return_date", "departure_date").cast("double").alias("trip_days"),
        F.col("num_travelers").cast("double").alias("num_travelers"),
        F.log1p(F.col("total_premium").cast("double")).alias("log_premium"),
        F.datediff("filing_date", "sign_date").cast("double").alias("days_after_signing"),
        F.datediff("filing_date", "departure_date").cast("double").alias("days_after_departure"),
        "description_length",
        F.col("claims_that_year").cast("double").alias("claims_that_year"),
    ).fillna(0.0, subset=NUMERIC)


def _labelled(p: Portfolio) -> DataFrame:
    labels = p.assessments.groupBy("claim_id").agg(
        F.max(F.col("result") == "approved").cast("double").alias("label")
    )
    return claim_features(p).join(labels, "claim_id")


def _pipeline() -> Pipeline:
    encoder = OneHotEncoder(
        inputCols=CATEGORICAL, outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[encoder, assembler, model])


def _held_out() -> F.Column:
    return F.pmod(F.xxhash64("claim_id"), F.lit(HELD_OUT_BUCKETS)) == 0


def train_approval_model(p: Portfolio) -> ApprovalModel:
    """Fits on four fifths of the assessed claims and reports the area under
    the ROC curve on the held-out fifth."""
    # Written once: every step of the fit reads the rows again.
    data = cut_lineage(_labelled(p).fillna(0, subset=CATEGORICAL))
    train = data.filter(~_held_out())
    test = data.filter(_held_out())
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return ApprovalModel(model, float(auc))


def score_queue(p: Portfolio, trained: ApprovalModel) -> DataFrame:
    """Open claims with their estimated approval probability and the
    model's held-out area under the ROC curve."""
    queue = claim_features(p).filter(F.col("claim_status").isin(*OPEN_CLAIM_STATUSES)).fillna(0, subset=CATEGORICAL)
    scored = trained.model.transform(queue)
    return scored.select(
        "claim_id", "contract_id", "claim_type_id", "filing_date",
        vector_to_array("probability")[1].alias("approval_probability"),
        F.lit(trained.held_out_auc).alias("model_held_out_auc"),
    )

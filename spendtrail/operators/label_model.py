"""Predicting a profile's label from its attributes with Spark ML.

Each pair of attribute and value is hashed to one of ``2**18`` feature slots (a null
or empty value counts as a value), and a logistic regression is fitted on the
profiles whose label is ``0`` or ``1``. A stable hash of ``pid`` holds out about one profile in
``holdout_buckets`` so accuracy can be measured on profiles the model has not
seen; every profile, labelled or not, is then scored.

Training is distributed: hashing needs no dictionary of values, so the model has a
fixed size, and the optimizer aggregates gradients across partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("gender", "age", "province", "city", "make", "model")
FEATURE_SLOTS = 1 << 18


@dataclass(frozen=True)
class LabelModel:
    model: PipelineModel
    holdout_auc: float | None


def _prepared(profiles: DataFrame, holdout_buckets: int) -> DataFrame:
    # Null and empty values become categories of their own with printable names.
    cols = [
        F.when(F.col(c).isNull(), F.lit("<null>")).when(F.col(c) == "", F.lit("<empty>")).otherwise(F.col(c)).alias(c)
        for c in FEATURES
    ]
    bucket = F.pmod(F.xxhash64(F.col("pid")), F.lit(holdout_buckets))
    return profiles.select(
        "pid",
        "label",
        *cols,
        (bucket == 0).alias("holdout"),
        F.when(F.col("label") == "1", F.lit(1.0)).when(F.col("label") == "0", F.lit(0.0)).alias("target"),
    )


def fit_label_model(profiles: DataFrame, holdout_buckets: int = 5, reg: float = 0.01) -> LabelModel:
    """Fit on labelled profiles outside the holdout; report AUC on the holdout."""
    data = _prepared(profiles, holdout_buckets)
    labelled = data.where(F.col("target").isNotNull())
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=FEATURE_SLOTS)
    regression = LogisticRegression(
        featuresCol="features", labelCol="target", regParam=reg, elasticNetParam=0.0, maxIter=50
    )
    model = Pipeline(stages=[hasher, regression]).fit(labelled.where(~F.col("holdout")))
    held = labelled.where(F.col("holdout"))
    auc = None
    if held.limit(1).count():
        scored = model.transform(held)
        auc = BinaryClassificationEvaluator(labelCol="target", rawPredictionCol="rawPrediction").evaluate(scored)
    return LabelModel(model, auc)


def score_profiles(fitted: LabelModel, profiles: DataFrame, holdout_buckets: int = 5) -> DataFrame:
    """Every profile with the probability of label 1 and the predicted label."""
    scored = fitted.model.transform(_prepared(profiles, holdout_buckets))
    return scored.select(
        "pid",
        "label",
        "holdout",
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def label_model(profiles: DataFrame, holdout_buckets: int = 5) -> DataFrame:
    """Fit the model and score every profile: pid, label, holdout, score, predicted."""
    return score_profiles(fit_label_model(profiles, holdout_buckets), profiles, holdout_buckets)

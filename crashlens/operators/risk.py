"""A casualty-risk model: the chance that a collision hurts someone.

A logistic regression over hashed categorical features (hour, borough,
factor, site).  Feature hashing keeps the model a fixed size however many
sites the city has, and training runs as Spark ML's distributed optimiser
(tree-aggregated gradients), so nothing is gathered per row.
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

from crashlens.functions import text
from crashlens.session import new_work_dir

FEATURES = ["hour_text", "borough", "factor", "site"]


def model_frame(incidents: DataFrame) -> DataFrame:
    """Incidents with the label ``hurt`` (any casualty) and the feature columns."""
    return incidents.select(
        "*",
        (F.col("total") > 0).cast("double").alias("hurt"),
        F.col("hour").cast("string").alias("hour_text"),
        F.concat_ws(" & ", F.col("street0"), text.site_street1(F.col("street1"))).alias("site"),
    )


@dataclass
class RiskModel:
    model: PipelineModel
    held_out_auc: float | None


def train_risk_model(
    incidents: DataFrame, num_features: int = 1 << 16, reg_param: float = 0.1, seed: int = 7, holdout: float = 0.2
) -> RiskModel:
    """Fit on a ``1 - holdout`` share of rows, chosen by a hash of each row; report ROC AUC on the rest.

    The fitted pipeline is saved and loaded again: a fresh one carries its
    training session along, which can hold objects that don't serialise.
    """
    frame = model_frame(incidents)
    share = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in incidents.columns]), F.lit(10_000)) / 10_000
    train, test = frame.where(share >= holdout), frame.where(share < holdout)
    pipeline = Pipeline(
        stages=[
            FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=num_features),
            LogisticRegression(featuresCol="features", labelCol="hurt", regParam=reg_param, maxIter=50),
        ]
    )
    path = new_work_dir(incidents.sparkSession, "risk_model")
    pipeline.fit(train).write().save(path)
    model = PipelineModel.load(path)
    auc = None
    if holdout > 0:
        evaluator = BinaryClassificationEvaluator(labelCol="hurt", rawPredictionCol="rawPrediction")
        auc = evaluator.evaluate(model.transform(test))
    return RiskModel(model=model, held_out_auc=auc)


def score_incidents(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Each incident with its label and the predicted chance that someone was hurt."""
    scored = model.transform(model_frame(incidents))
    return scored.select(
        "hour",
        "borough",
        "street0",
        "street1",
        "factor",
        F.col("hurt").cast("boolean").alias("hurt"),
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )


def site_risk(scored: DataFrame) -> DataFrame:
    """Per site, the mean predicted chance of a casualty next to the share of incidents that had one; riskiest first."""
    site = [F.col("street0"), text.site_street1(F.col("street1")).alias("street1")]
    return (
        scored.groupBy(*site)
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.avg("risk").alias("predicted_risk"),
            F.avg(F.col("hurt").cast("double")).alias("observed_share"),
        )
        .orderBy(F.desc("predicted_risk"), "street0", "street1")
    )

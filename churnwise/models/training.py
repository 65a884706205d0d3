"""Churn and revenue estimators, candidate comparison, persistence and run history.

Every candidate is a ``PipelineModel`` of the frozen encoding followed by the estimator, so the
saved winner scores raw feature rows. Training rows are encoded once and cached; each fit then
reads the cache.
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.models.boosting import GradientBoosting
from churnwise.models.encoding import Encoding
from churnwise.models.forest import RandomForest
from churnwise.operators.metrics import binary_metrics, regression_metrics
from churnwise.sources.local import small_frame

logger = logging.getLogger(__name__)

SEED = 42
# Trees deeper than this add nothing on these inputs.
FOREST_DEPTH = 12
BOOSTING = {"labelCol": "label", "maxIter": 250, "maxDepth": 4, "stepSize": 0.05, "rowShare": 0.85, "featureShare": 0.85, "seed": SEED}

CHURN_CANDIDATES = ["logistic", "random_forest", "boosted_trees"]
VALUE_CANDIDATES = ["elastic_net", "random_forest", "boosted_trees"]


def churn_estimator(name: str, n_train: int):
    """The three churn candidates with their fixed settings."""
    if name == "logistic":
        # 0.5 |w|^2 + sum of log losses == MLlib's mean log loss + (regParam / 2) |w|^2 with
        # regParam = 1 / n; features are already standardized, so no internal rescaling.
        return LogisticRegression(labelCol="label", regParam=1.0 / n_train, elasticNetParam=0.0,
                                  standardization=False, maxIter=1500, tol=1e-10)
    if name == "random_forest":
        return RandomForest(kind="classifier", labelCol="label", weightCol="class_weight", numTrees=250,
                            minInstancesPerNode=4, featureSubsetStrategy="sqrt",
                            maxDepth=FOREST_DEPTH, seed=SEED)
    if name == "boosted_trees":
        return GradientBoosting(loss="logistic", **BOOSTING)
    raise ValueError(f"unknown churn model {name}")


def value_estimator(name: str, label_std: float, alpha: float = 0.05, l1_ratio: float = 0.3):
    """The three revenue candidates. The elastic net's penalties are converted so MLlib
    minimises (1/2n) SSE + alpha * l1_ratio * |w|_1 + 0.5 * alpha * (1 - l1_ratio) * |w|^2:
    MLlib scales the L2 term by the label's deviation."""
    if name == "elastic_net":
        a = alpha * l1_ratio
        b = alpha * (1.0 - l1_ratio) * label_std
        return LinearRegression(labelCol="label", regParam=a + b, elasticNetParam=a / (a + b),
                                standardization=False, maxIter=5000, tol=1e-12)
    if name == "random_forest":
        return RandomForest(kind="regressor", labelCol="label", numTrees=250, minInstancesPerNode=3,
                            featureSubsetStrategy="all", maxDepth=FOREST_DEPTH, seed=SEED)
    if name == "boosted_trees":
        return GradientBoosting(loss="squared", **BOOSTING)
    raise ValueError(f"unknown value model {name}")


def estimator_params(est) -> dict[str, str]:
    return {p.name: str(v) for p, v in est.extractParamMap().items()
            if p.name not in ("featuresCol", "labelCol", "predictionCol", "probabilityCol",
                              "rawPredictionCol", "weightCol", "seed", "trees")}


def with_class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (2 n_class) per class, from one aggregate."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = {k: n / (2.0 * v) for k, v in counts.items()}
    expr = F.lit(1.0)
    for k, v in w.items():
        expr = F.when(F.col(label) == k, F.lit(v)).otherwise(expr)
    return train.withColumn("class_weight", expr)


def fit_candidate(encoding: Encoding, encoded_train: DataFrame, estimator) -> PipelineModel:
    """Fit on encoded rows and prepend the frozen encoding."""
    fitted = estimator.fit(encoded_train)
    return PipelineModel(stages=[*encoding.stages(), fitted])


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows: adds churn_probability (class 1)."""
    out = model.transform(rows)
    return out.withColumn("churn_probability", vector_to_array("probability")[1])


def value_prediction(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows: adds the raw (unclipped) revenue prediction as ``value_raw``."""
    return model.transform(rows).withColumn("value_raw", F.col("prediction"))


def evaluate_churn(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = churn_probability(model, test).select("label", "churn_probability")
    return binary_metrics(scored, "label", "churn_probability").drop("rows")


def evaluate_value(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = value_prediction(model, test).select("label", "value_raw")
    return regression_metrics(scored, "label", "value_raw").drop("rows")


def leaderboard(spark: SparkSession, metrics: list[tuple[str, dict]], key: str,
                higher_is_better: bool, columns: list[str]) -> tuple[DataFrame, str]:
    """Rank candidates on the unrounded key metric (earlier wins ties) and report metrics
    rounded half-even to 4 decimals. ``metrics`` holds a handful of small dicts."""
    best, best_val = None, None
    for name, m in metrics:
        v = m[key]
        if v is None:
            continue
        if best is None or (v > best_val if higher_is_better else v < best_val):
            best, best_val = name, v
    if best is None:
        best = metrics[0][0]
    rows = [(name, *[m[c] for c in columns], name == best) for name, m in metrics]
    schema = "model string, " + ", ".join(f"{c} double" for c in columns) + ", selected boolean"
    df = small_frame(spark, rows, schema)
    return df.select("model", *[F.bround(c, 4).alias(c) for c in columns], "selected"), best


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


class ModelNotFoundError(FileNotFoundError):
    """Raised when a saved model is missing."""


def load_model(spark: SparkSession, path: str, name: str) -> PipelineModel:
    from churnwise.sources.files import path_exists
    if not path_exists(spark, f"{path}/metadata"):
        raise ModelNotFoundError(f"no saved {name} model at {path}")
    return PipelineModel.load(path)


RUN_SCHEMA = ("run_name string, model_family string, logged_at timestamp, "
              "params map<string,string>, metrics map<string,double>, artifacts array<string>")


def log_runs(spark: SparkSession, path: str, runs: list[dict]) -> list[str]:
    """Append run records to a Parquet run-history table and return the names of those stored.

    A record that can't be stored is reported in the log; it stops neither the others nor the training.
    """
    stored = []
    for r in runs:
        try:
            metrics = {k: (float(v) if v is not None else None) for k, v in r["metrics"].items()}
            row = (r["run_name"], r["model_family"], None, r["params"], metrics, r.get("artifacts", []))
            df = spark.createDataFrame([row], RUN_SCHEMA).withColumn("logged_at", F.current_timestamp())
            df.write.mode("append").parquet(path)
            stored.append(r["run_name"])
        except Exception as exc:
            logger.warning("run record %s was not stored: %s", r.get("run_name"), exc)
    return stored


def run_record(prefix: str, name: str, est, metrics: dict, artifacts: list[str]) -> dict:
    return {"run_name": f"{prefix}-{name}", "model_family": type(est).__name__,
            "params": estimator_params(est), "metrics": metrics, "artifacts": artifacts,
            "time": time.time()}

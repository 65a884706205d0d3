"""Model jobs: splits, encoding, the six candidates, training with selection, and scoring.

Fitted models are saved under the shared work folder, keyed by a fingerprint of the modelling
table, and reloaded by the scoring jobs; a job that finds no saved model trains it first.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import clean_label
from churnwise.models import encoding as enc
from churnwise.models import training as tr
from churnwise.sources.files import input_fingerprint, path_exists, write_json_report
from churnwise.sources.tables import read_table, table_path
from churnwise.sources.local import small_frame

CHURN_METRICS = ["roc_auc", "pr_auc", "precision", "recall", "f1", "brier"]
VALUE_METRICS = ["mae", "rmse", "r2"]


def model_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    from churnwise.session import job_dir
    fp = input_fingerprint(spark, [table_path(data_dir, "modeling_table")])
    return job_dir(spark, data_dir, "models", fp, *parts)


def _modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "modeling_table")


LABELS = {"churn": "churn_30d", "value": "next_30d_revenue"}


def task_split(rows: DataFrame, task_name: str) -> DataFrame:
    """The valid rows of a task ("churn" or "value") with their side of its deterministic split."""
    valid = enc.valid_rows(rows, LABELS[task_name])
    return enc.stratified_split(valid) if task_name == "churn" else enc.random_split(valid)


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_split(_modeling(spark, data_dir), "churn")


def value_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return task_split(_modeling(spark, data_dir), "value")


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 75/25 split of valid churn rows that keeps the churn rate."""
    return churn_split(spark, data_dir).select("customer_id", "churn_30d", "split")


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 75/25 split of valid revenue rows."""
    return value_split(spark, data_dir).select("customer_id", "next_30d_revenue", "split")


# Rows per partition of the cached training set: iterative fits run several stages per round,
# so partitions must not be tiny, yet small inputs should still use several cores. Only the
# data decides, so the same rows give the same models on any cluster.
TRAIN_ROWS_PER_PARTITION = 25_000


class _Task:
    """One task's split of ``rows``, frozen encoding and cached encoded train and test rows."""

    def __init__(self, rows: DataFrame, task_name: str):
        label = LABELS[task_name]
        self.split = task_split(rows, task_name).persist()
        n_rows = self.split.count()
        self.encoding = enc.fit_encoding(self.split.where(F.col("split") == "train"))
        encoded = self.encoding.pipeline_model().transform(self.split.withColumn("label", F.col(label).cast("double")))
        # the same rows always meet in the same partitions and order, so that they give the same models
        train = (encoded.where(F.col("split") == "train")
                 .repartition(max(2, -(-n_rows // TRAIN_ROWS_PER_PARTITION)), "customer_id")
                 .sortWithinPartitions("customer_id", "label", *enc.NUMERIC_INPUTS)
                 .select("customer_id", "label", "features", "plan", "region"))
        self.train = (tr.with_class_weights(train) if task_name == "churn" else train).persist()
        self.test = self.split.where(F.col("split") == "test").withColumn("label", F.col(label).cast("double"))
        self.n_train = self.train.count()

    def close(self) -> None:
        self.train.unpersist()
        self.split.unpersist()


def model_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded inputs of the churn split: standardized numbers then one-hot plan and region,
    fitted on training rows."""
    split = churn_split(spark, data_dir)
    encoding = enc.fit_encoding(split.where(F.col("split") == "train"))
    out = encoding.pipeline_model().transform(split)
    return out.select("customer_id", "split", enc.encoded_array(out).alias("features"),
                      F.array(*[F.lit(n) for n in encoding.feature_names]).alias("feature_names"))


def fitted_candidate(spark: SparkSession, rows: DataFrame, root: str, task_name: str, name: str,
                     task: _Task | None = None) -> PipelineModel:
    """A candidate fitted to ``rows`` and saved under ``root``, or reloaded from there."""
    path = f"{root}/{task_name}_candidates/{name}"
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    own, task = task is None, task or _Task(rows, task_name)
    try:
        if task_name == "churn":
            est = tr.churn_estimator(name, task.n_train)
        else:
            std = task.train.agg(F.stddev_pop("label")).collect()[0][0] or 1.0
            est = tr.value_estimator(name, std)
        model = tr.fit_candidate(task.encoding, task.train, est)
        tr.save_model(model, path)
        return model
    finally:
        if own:
            task.close()


def _candidate(spark: SparkSession, data_dir: str, task_name: str, name: str) -> PipelineModel:
    """A candidate fitted to the modelling table, reloaded when saved earlier for the same inputs."""
    return fitted_candidate(spark, _modeling(spark, data_dir), model_dir(spark, data_dir), task_name, name)


def _coefficients(spark: SparkSession, model: PipelineModel, names: list[str]) -> DataFrame:
    fitted = model.stages[-1]
    rows = [(n, float(c)) for n, c in zip(names, fitted.coefficients.toArray())]
    rows.append(("intercept", float(fitted.intercept)))
    return small_frame(spark, rows, "feature string, coefficient double")


def _feature_names(model: PipelineModel) -> list[str]:
    """Feature names of a fitted candidate, from its encoding stage."""
    return enc.feature_names_of(model)


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic churn model (inverse strength 1) and its intercept."""
    model = _candidate(spark, data_dir, "churn", "logistic")
    return _coefficients(spark, model, _feature_names(model))


def value_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the elastic-net revenue model (alpha 0.05, L1 ratio 0.3)."""
    model = _candidate(spark, data_dir, "value", "elastic_net")
    return _coefficients(spark, model, _feature_names(model))


def _holdout(spark: SparkSession, data_dir: str, task_name: str) -> DataFrame:
    split = churn_split(spark, data_dir) if task_name == "churn" else value_split(spark, data_dir)
    label = "churn_30d" if task_name == "churn" else "next_30d_revenue"
    return split.where(F.col("split") == "test").withColumn("label", F.col(label).cast("double"))


def _churn_metrics(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = _candidate(spark, data_dir, "churn", name)
    return tr.evaluate_churn(model, _holdout(spark, data_dir, "churn")).select(*CHURN_METRICS)


def _value_metrics(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model = _candidate(spark, data_dir, "value", name)
    return tr.evaluate_value(model, _holdout(spark, data_dir, "value")).select(*VALUE_METRICS)


def churn_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the balanced random forest churn classifier."""
    return _churn_metrics(spark, data_dir, "random_forest")


def churn_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the gradient-boosted churn classifier."""
    return _churn_metrics(spark, data_dir, "boosted_trees")


def value_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the random forest revenue regressor."""
    return _value_metrics(spark, data_dir, "random_forest")


def value_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the gradient-boosted revenue regressor."""
    return _value_metrics(spark, data_dir, "boosted_trees")


# Candidates fitted at the same time; boosting runs many small jobs that leave cores idle, so
# concurrent fits share the cluster better than a sequence (as MLlib's tuning parallelism does).
FIT_PARALLELISM = 3


def train_models(spark: SparkSession, rows: DataFrame, root: str, task_name: str) -> DataFrame:
    """Fit all candidates of a task ("churn" or "value") to ``rows``, compare them on the holdout and
    save the best as ``root``/<task>. Returns the leaderboard, which is also stored as JSON."""
    from concurrent.futures import ThreadPoolExecutor
    churn = task_name == "churn"
    names = tr.CHURN_CANDIDATES if churn else tr.VALUE_CANDIDATES
    task = _Task(rows, task_name)

    def fit_and_score(name: str):
        model = fitted_candidate(spark, rows, root, task_name, name, task)
        m = (tr.evaluate_churn(model, task.test) if churn
             else tr.evaluate_value(model, task.test)).collect()[0].asDict()
        run = tr.run_record(task_name, name, model.stages[-1], m, [f"{root}/{task_name}_candidates/{name}"])
        return (name, m), run

    try:
        with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
            done = list(pool.map(fit_and_score, names))   # keeps candidate order
    finally:
        task.close()
    board, best = tr.leaderboard(spark, [d[0] for d in done], "roc_auc" if churn else "rmse", churn,
                                 CHURN_METRICS if churn else VALUE_METRICS)
    tr.save_model(PipelineModel.load(f"{root}/{task_name}_candidates/{best}"), f"{root}/{task_name}")
    tr.log_runs(spark, f"{root}/runs", [d[1] for d in done])
    path = f"{root}/reports/{task_name}_leaderboard"
    write_json_report(board, path)
    return spark.read.schema(board.schema).json(path)


def _train(spark: SparkSession, data_dir: str, task_name: str) -> DataFrame:
    return train_models(spark, _modeling(spark, data_dir), model_dir(spark, data_dir), task_name)


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three churn candidates, compare on the holdout, save the best; the leaderboard."""
    return _train(spark, data_dir, "churn")


def value_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three revenue candidates, compare on the holdout, save the best; the leaderboard."""
    return _train(spark, data_dir, "value")


def saved_model(spark: SparkSession, data_dir: str, task_name: str) -> PipelineModel:
    """The selected model of a task, trained first when none is saved for these inputs."""
    path = model_dir(spark, data_dir, task_name)
    if not path_exists(spark, f"{path}/metadata"):
        _train(spark, data_dir, task_name)
    return tr.load_model(spark, path, task_name)


def ensure_models(spark: SparkSession, data_dir: str,
                  tasks: tuple[str, ...] = ("churn", "value")) -> dict[str, object]:
    """Make sure each task has a saved selected model, training missing ones concurrently.
    Returns, per task, the loaded model or the exception that prevented it."""
    from concurrent.futures import ThreadPoolExecutor

    def get(task: str):
        try:
            return saved_model(spark, data_dir, task)
        except Exception as exc:  # reported per task by the caller
            return exc

    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return dict(zip(tasks, pool.map(get, tasks)))


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid modelling rows for scoring (labels not required), repeats kept."""
    return enc.valid_rows(_modeling(spark, data_dir))


def score_churn(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    scored = tr.churn_probability(model, rows)
    return scored.select(*keep, "churn_probability",
                         (F.col("churn_probability") >= 0.5).alias("high_risk"))


def score_value(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    scored = tr.value_prediction(model, rows)
    return scored.select(*keep, F.greatest(F.col("value_raw"), F.lit(0.0))
                         .alias("predicted_next_30d_revenue"))


def score_churn_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and high-risk flag for every valid modelling row."""
    return score_churn(saved_model(spark, data_dir, "churn"), scoring_rows(spark, data_dir),
                       ["customer_id"])


def score_value_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted next-30-day revenue, floored at 0, for every valid modelling row."""
    return score_value(saved_model(spark, data_dir, "value"), scoring_rows(spark, data_dir),
                       ["customer_id"])


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with both scores computed in one pass (each row scored by both models)."""
    rows = scoring_rows(spark, data_dir).withColumn("_plan", clean_label("plan")).withColumn(
        "_region", clean_label("region"))
    keep = ["customer_id", "_plan", "_region", *enc.NUMERIC_INPUTS, "plan", "region"]
    churn = score_churn(saved_model(spark, data_dir, "churn"), rows, keep)
    return score_value(saved_model(spark, data_dir, "value"), churn,
                       [*keep, "churn_probability", "high_risk"])


def churn_risk_by_plan_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows, mean churn probability and high-risk count and share per plan and region."""
    scored = score_churn(saved_model(spark, data_dir, "churn"),
                         scoring_rows(spark, data_dir).withColumn("_plan", clean_label("plan"))
                         .withColumn("_region", clean_label("region")), ["_plan", "_region"])
    return (scored.groupBy(F.col("_plan").alias("plan"), F.col("_region").alias("region"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("churn_probability").alias("mean_churn_probability"),
                 F.count_if("high_risk").alias("high_risk_rows"))
            .withColumn("high_risk_share", F.col("high_risk_rows") / F.col("rows")))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan: predicted revenue of high-risk rows and expected loss (probability x value)."""
    scored = scored_rows(spark, data_dir)
    v = F.col("predicted_next_30d_revenue")
    return (scored.groupBy(F.col("_plan").alias("plan"))
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.count_if("high_risk").alias("high_risk_rows"),
                 F.coalesce(F.sum(F.when(F.col("high_risk"), v)), F.lit(0.0)).alias("revenue_at_risk"),
                 F.coalesce(F.sum(F.col("churn_probability") * v), F.lit(0.0))
                 .alias("expected_revenue_loss")))


def model_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run records appended by the training jobs: one per fitted candidate and run, with model
    family, parameters, holdout metrics and artifact paths (training first if none ran)."""
    for task, model in ensure_models(spark, data_dir).items():
        if isinstance(model, Exception):
            raise model
    path = model_dir(spark, data_dir, "runs")
    return spark.read.schema(tr.RUN_SCHEMA).parquet(path)

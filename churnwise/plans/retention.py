"""Retention jobs: whom to call first and why, and whom a nudge would keep."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import unit_hash
from churnwise.models import attribution as attr
from churnwise.models import encoding as enc
from churnwise.models import training as tr
from churnwise.models import uplift
from churnwise.models.forest import Forest
from churnwise.operators import dedupe, experiments as ab
from churnwise.plans import explain as xpl
from churnwise.plans import models as pm
from churnwise.plans.experiments import reduced_assignments
from churnwise.session import job_dir
from churnwise.sources.files import write_json_report, write_new_version
from churnwise.sources.tables import read_table

INPUTS = [*enc.NUMERIC_INPUTS, *enc.CATEGORICAL_INPUTS]
MOST_REASONS = 3
NUDGE = "retention_nudge_v1"
HELD_OUT = 0.25
UPLIFT_GROUPS = 5


def main_reasons(contributions: str, names: list[str] = INPUTS, most: int = MOST_REASONS) -> Column:
    """Names of up to ``most`` inputs that raise the score, strongest first; equal ones keep the order of ``names``."""
    ranked = F.transform(contributions, lambda c, i: F.struct((-c).alias("c"), F.get(F.array(*map(F.lit, names)), i).alias("name"), i.alias("i")))
    raising = F.array_sort(F.transform(F.filter(ranked, lambda r: r["c"] < 0), lambda r: F.struct(r["c"], r["i"], r["name"])))
    return F.transform(F.slice(raising, 1, most), lambda r: r["name"])


def call_list(churn: PipelineModel, churn_path: str, value: PipelineModel, rows: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows at high risk by the model ``churn`` (saved at ``churn_path``), with the expected loss of
    revenue and what each input adds to the score.

    The score is compared with its mean over ``sample`` (for trees, over a part of it). A forest's score is
    the probability, any other model's the log-odds. The plan and the region add up what their categories give.
    """
    spark, fitted = rows.sparkSession, churn.stages[-1]
    scored = tr.churn_probability(churn, rows).where("churn_probability >= 0.5").select(
        "customer_id", *INPUTS, "churn_probability", enc.encoded_array(rows).alias("_x"))
    inputs = enc.feature_inputs_of(churn)
    forest = isinstance(fitted, (RandomForestClassificationModel, Forest))
    if isinstance(fitted, LogisticRegressionModel):
        x = np.array([r.x for r in xpl._encoded(churn, sample).select("x").collect()])
        weights, means = fitted.coefficients.toArray(), x.mean(axis=0)
        base = F.lit(float(fitted.intercept + weights @ means))
        contributions = attr.linear_contributions("_x", weights, means, inputs, INPUTS)
    else:
        background = xpl.tree_background(xpl._encoded(churn, sample))
        p = F.col("churn_probability")
        base = F.lit(tr.churn_probability(churn, background).agg(F.avg(p if forest else F.ln(p / (1 - p)))).first()[0])
        tables, scale = xpl.tree_tables(spark, churn, churn_path)
        x = np.array([r.x for r in background.select("x").collect()])
        contributions = attr.tree_contributions("_x", x, tables, scale, inputs, INPUTS)
    return pm.score_value(value, scored, ["customer_id", "churn_probability", "_x"]).select(
        "customer_id", "churn_probability", (F.col("churn_probability") * F.col("predicted_next_30d_revenue")).alias("expected_loss"),
        F.lit("probability" if forest else "log_odds").alias("scale"), base.alias("base_value"), contributions.alias("contributions")).withColumn(
        "reasons", main_reasons("contributions"))


def retention_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer at high risk of churning, the revenue at stake, and the inputs that drive the risk."""
    models = pm.ensure_models(spark, data_dir)
    for model in models.values():
        if isinstance(model, Exception):
            raise model
    return call_list(models["churn"], pm.model_dir(spark, data_dir, "churn"), models["value"], pm.scoring_rows(spark, data_dir),
                     xpl.explain_sample(spark, data_dir))


def nudge_uplift(spark: SparkSession, data_dir: str, experiment: str = NUDGE) -> DataFrame:
    """How much the nudge would raise each subscriber's chance to convert, learned from its experiment.

    A first model learns from three quarters of the experiment's customers. The others show whether it can
    be trusted: a JSON report compares their observed lift in groups of rising predicted uplift. The
    model that scores everyone then learns from all of them.
    """
    log = read_table(spark, data_dir, "ab_assignments").where(F.col("experiment_id") == experiment)
    first = log.groupBy("customer_id").agg(F.to_date(F.min("logged_at")).alias("first_day"))
    signup = dedupe.current_subscribers(read_table(spark, data_dir, "subscribers")).select("customer_id", "signup_date")
    described = uplift.described_customers(signup, read_table(spark, data_dir, "feature_history"), first)
    # one row per customer, stored so that the history is gone through once
    days = spark.read.schema(described.schema).parquet(write_new_version(spark, described, job_dir(spark, data_dir, "features", "nudge_uplift")))
    outcomes = reduced_assignments(spark, data_dir).where(F.col("experiment_id") == experiment).where(
        "variant in ('control', 'treatment') and converted is not null").select("customer_id", "variant", "converted")
    seen = days.where("before is not null").join(outcomes, "customer_id").select("customer_id", "variant", "converted", "before").persist()
    held_out = unit_hash("uplift", F.col("customer_id")) < HELD_OUT
    trial = uplift.fit_uplift(seen.where(~held_out))
    write_json_report(observed_lift(trial.score(seen.where(held_out), "before")), job_dir(spark, data_dir, "reports", "nudge_uplift"))
    model = uplift.fit_uplift(seen)
    seen.unpersist()
    return model.score(days, "latest").select("customer_id", "conversion_without", "conversion_with", "uplift")


def observed_lift(scored: DataFrame, groups: int = UPLIFT_GROUPS) -> DataFrame:
    """Predicted uplift and observed A/B statistics of customers in ``groups`` of rising predicted uplift."""
    shares = [k / groups for k in range(1, groups)]
    edges = scored.agg(F.percentile_approx("uplift", shares, 10_000)).first()[0] or []
    group = sum((F.when(F.col("uplift") > edge, 1).otherwise(0) for edge in edges), F.lit(1))
    scored = scored.withColumn("uplift_group", group)
    predicted = scored.groupBy("uplift_group").agg(F.avg("uplift").alias("predicted_uplift"))
    return predicted.join(ab.ab_statistics(ab.arm_counts(scored, ["uplift_group"])), "uplift_group").orderBy("uplift_group")

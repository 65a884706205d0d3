"""Batch ETL with its gate, report and export round trips, inferred CSV scans, the subscriber
current-state upsert, and metrics of fixed stand-in scores."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators import dedupe, features as feat, quality as q
from churnwise.operators.metrics import binary_metrics, regression_metrics
from churnwise.plans import features as pf
from churnwise.plans.common import AS_OF
from churnwise.plans.quality import quarantine_bad_fact_rows
from churnwise.session import job_dir
from churnwise.sources.files import (read_csv_export, read_csv_inferred, read_current_version,
                                     read_json_report, write_csv_export, write_json_report,
                                     write_new_version)
from churnwise.sources.tables import declared_schema, read_table

logger = logging.getLogger(__name__)


def build_gated_mart(spark: SparkSession, root: str, subscribers: DataFrame, events: DataFrame, payments: DataFrame,
                     labels: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The batch feature job on deduplicated inputs: gate first, then write the labelled mart.

    The gate's report is stored as JSON under ``root`` in any case. If it finds a violation, the job
    ends with :class:`~churnwise.operators.quality.QualityGateError` and writes no mart. Otherwise it
    overwrites the mart as Parquet, stamped with the run's time, exports it without the stamp as CSV
    and returns the stored rows.
    """
    gate = q.quality_gate(subscribers, events, payments, as_of)
    write_json_report(gate, f"{root}/quality_report")
    q.enforce_gate(read_json_report(spark, f"{root}/quality_report", gate.schema).collect()[0])
    mart = pf.with_labels(feat.rfm_features(subscribers, events, payments, as_of), labels)
    mart.write.mode("overwrite").parquet(f"{root}/mart")
    stored = spark.read.schema(mart.schema).parquet(f"{root}/mart")
    write_csv_export(stored.drop("etl_run_ts"), f"{root}/mart_csv")
    return stored


def feature_mart_etl(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Run the batch feature job on the deduplicated inputs and return its gate's report, also where
    the gate ended the job."""
    root = job_dir(spark, data_dir, "etl")
    try:
        build_gated_mart(spark, root, dedupe.current_subscribers(read_table(spark, data_dir, "subscribers")),
                         dedupe.dedupe_events(read_table(spark, data_dir, "usage_events")),
                         dedupe.dedupe_payments(read_table(spark, data_dir, "payments")),
                         read_table(spark, data_dir, "modeling_table"), as_of)
    except q.QualityGateError as failure:
        logger.warning("%s", failure)
    return read_json_report(spark, f"{root}/quality_report", q.GATE_SCHEMA)


def clean_feature_mart(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Run the batch feature job on repaired inputs: bad events and payments are quarantined first,
    with their reason, and the mart is computed from the clean ones alone."""
    quarantine_bad_fact_rows(spark, data_dir, as_of)
    events, payments = (spark.read.parquet(job_dir(spark, data_dir, "validated", name)).where("status = 'clean'").select(
        *declared_schema(name).fieldNames()) for name in ("usage_events", "payments"))
    return build_gated_mart(spark, job_dir(spark, data_dir, "clean_etl"),
                            dedupe.current_subscribers(read_table(spark, data_dir, "subscribers")), events, payments,
                            read_table(spark, data_dir, "modeling_table"), as_of)


def dedupe_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event_id: the earliest-ingested copy."""
    return pf.deduplicated_events(spark, data_dir)


def upsert_subscribers(spark: SparkSession, batch: DataFrame, root: str) -> str:
    """Merge a batch of subscriber export rows into the current-state table: a row replaces the
    stored one only when its updated_at is later, so merging in any order or twice gives the
    same state. Each merge writes a new committed version."""
    current = read_current_version(spark, root, declared_schema("subscribers"))
    rows = batch if current is None else current.unionByName(batch)
    return write_new_version(spark, dedupe.current_subscribers(rows), root)


def subscriber_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the subscriber export into a versioned current-state table and return it."""
    root = job_dir(spark, data_dir, "subscriber_state")
    path = upsert_subscribers(spark, read_table(spark, data_dir, "subscribers"), root)
    return spark.read.schema(declared_schema("subscribers")).parquet(path)


def binary_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification metrics of the stand-in churn score min(1, recency_days / 60)."""
    rows = read_table(spark, data_dir, "modeling_table").where(
        F.col("churn_30d").isNotNull() & F.col("recency_days").isNotNull())
    scored = rows.select(F.col("churn_30d").alias("y"),
                         F.least(F.lit(1.0), F.col("recency_days") / F.lit(60.0)).alias("s"))
    return binary_metrics(scored, "y", "s")


def regression_metrics_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast metrics of the stand-in prediction monetary_30d for next_30d_revenue."""
    from churnwise.functions.columns import is_finite
    rows = read_table(spark, data_dir, "modeling_table").where(
        is_finite("next_30d_revenue") & is_finite("monetary_30d"))
    return regression_metrics(rows, "next_30d_revenue", "monetary_30d")


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inputs as header CSV, read them back with inferred types, and report per
    table the inferred schema next to the declared one."""
    root = job_dir(spark, data_dir, "csv_inputs")
    frames = []
    for name in ["subscribers", "usage_events", "payments", "modeling_table"]:
        write_csv_export(read_table(spark, data_dir, name), f"{root}/{name}")
        inferred = read_csv_inferred(spark, f"{root}/{name}")
        frames.append(inferred.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(inferred.schema.simpleString()).alias("inferred_schema"),
            F.lit(declared_schema(name).simpleString()).alias("declared_schema")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _csv_roundtrip(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, read it back with its schema, and report rows and header."""
    write_csv_export(df, path)
    back = read_csv_export(spark, path, df.schema)
    return back.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("export"), "rows",
        F.array(*[F.lit(c) for c in df.columns]).alias("header"))


def csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports of the mart (without the run stamp), the segments and the churn
    importances, each read back with its source schema."""
    from churnwise.plans import explain as px, segments as ps
    root = job_dir(spark, data_dir, "exports")
    mart = pf.labelled_mart(spark, data_dir).drop("etl_run_ts")
    segs = ps.customer_segmentation(spark, data_dir)
    report = px.stored_shap_report(spark, data_dir)
    imp = report.where((F.col("task") == "churn") & (F.col("status") == "ok")).select(
        "feature", "mean_abs_shap")
    parts = [_csv_roundtrip(spark, "customer_feature_mart", mart, f"{root}/mart"),
             _csv_roundtrip(spark, "customer_segmentation", segs, f"{root}/segments"),
             _csv_roundtrip(spark, "shap_importance", imp, f"{root}/importance")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _report_equal(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON, read it back with its schema, and compare row multisets."""
    write_json_report(df, path)
    back = read_json_report(spark, path, df.schema)
    src = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    dst = back.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))
    cnt = src.groupBy("j").count().withColumnRenamed("count", "a")
    cnt2 = dst.groupBy("j").count().withColumnRenamed("count", "b")
    diff = cnt.join(cnt2, "j", "full").where(
        F.coalesce(F.col("a"), F.lit(0)) != F.coalesce(F.col("b"), F.lit(0)))
    rows = src.agg(F.count(F.lit(1)).alias("rows"))
    bad = diff.agg(F.count(F.lit(1)).alias("bad"))
    return (rows.withColumn("_k", F.lit(1)).join(bad.withColumn("_k", F.lit(1)), "_k")
            .select(F.lit(name).alias("report"), "rows", (F.col("bad") == 0).alias("equal")))


def json_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report written as JSON and read back with its declared schema, compared with the
    source rows (nulls, arrays and nesting included; doubles compared by their exact text)."""
    from churnwise.plans import experiments as pe, explain as px, models as pm, monitoring as pmon, quality as pq
    root = job_dir(spark, data_dir, "report_roundtrip")
    reduced = pe.reduced_assignments(spark, data_dir)
    from churnwise.operators import experiments as ab
    exp = pe.experiment_report_rows(ab.experiment_analysis(reduced), ab.segment_effects(reduced))
    reports = {
        "quality_report": pq.modeling_profile(spark, data_dir),
        "etl_quality_gate": pq.quality_gate_report(spark, data_dir),
        "experiment_analysis": exp,
        "churn_model_training": pm.churn_model_training(spark, data_dir),
        "value_model_training": pm.value_model_training(spark, data_dir),
        "shap_report": px.stored_shap_report(spark, data_dir),
        "monitoring_report": pmon.monitoring_rows(spark, data_dir),
    }
    parts = [_report_equal(spark, n, df, f"{root}/{n}") for n, df in reports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

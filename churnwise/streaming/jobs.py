"""Streaming jobs. Each runs with ``trigger(availableNow=True)`` and keeps its progress in a
checkpoint under the shared work folder, so a restart resumes where the last committed batch
ended; the job then returns its sink read back as a table.

* score_stream - validate arriving scoring requests, reject bad ones with a reason, score the
  rest with the saved churn and value models. One stream feeds both sinks, so each request lands in
  exactly one. The ids of all requests stay in a state store on disk, however old they are.
* stream_event_ingest - drop redelivered events, quarantine invalid ones, append clean events.
  Each micro-batch keeps the earliest copy per event_id and drops ids already committed by
  earlier batches; outputs go to per-batch folders written with overwrite, so a replayed batch
  replaces its own output instead of repeating it.
* streaming_feature_refresh - events and payments as one stream; each batch stores its new
  deduplicated rows, then recomputes the features of the customers it touched from the stored
  rows and writes a new version of the mart with those customers replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from churnwise.operators import dedupe, features as feat
from churnwise.operators.quality import validate_events
from churnwise.operators.requests import validate_requests
from churnwise.plans.common import AS_OF
from churnwise.plans.features import MART_COLUMNS
from churnwise.session import job_dir
from churnwise.sources.files import (list_versions, path_exists, read_current_version,
                                     write_new_version)
from churnwise.sources.tables import declared_schema, read_table
from churnwise.streaming.sources import stream_table
from churnwise.sources.local import small_frame


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
SCORES = ("request_id BIGINT, received_at TIMESTAMP_NTZ, customer_id BIGINT, churn_probability DOUBLE, "
          "high_risk BOOLEAN, predicted_next_30d_revenue DOUBLE")
REJECTS = "request_id BIGINT, received_at TIMESTAMP_NTZ, customer_id BIGINT, reason STRING"


def start_once_each(requests: DataFrame, write: Callable[[DataFrame, int], None], root: str,
                    **trigger: object) -> StreamingQuery:
    """Start passing each request of a stream to ``write`` once, when its id is seen first.

    Ids are remembered for ever, in state stores on disk, so a copy is recognised however late it comes.
    There is a store per core, since each micro-batch opens and commits all of them.
    """
    spark = requests.sparkSession
    before, partitions = spark.conf.get(STATE_STORE, None), spark.conf.get(PARTITIONS)
    # a query keeps the stores that it was first started with
    spark.conf.set(STATE_STORE, ON_DISK)
    spark.conf.set(PARTITIONS, str(min(int(partitions), spark.sparkContext.defaultParallelism)))
    try:
        return (requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
        spark.conf.set(PARTITIONS, partitions)


def start_scoring(requests: DataFrame, churn: PipelineModel, value: PipelineModel, root: str,
                  **trigger: object) -> StreamingQuery:
    """Start scoring the stream ``requests`` into the tables ``scores`` and ``rejects`` under ``root``.

    A request counts when its id is seen first; later copies are ignored, even with other content. Both
    sinks get one folder per micro-batch, which a repeated batch overwrites, so a restart at any point
    neither loses nor repeats a request.
    """
    from churnwise.plans import models as pm

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch).persist()
        try:
            accepted = checked.where(F.col("status") == "accepted")
            scored = pm.score_value(value, pm.score_churn(churn, accepted, accepted.columns),
                                    ["request_id", "received_at", "customer_id", "churn_probability", "high_risk"])
            scored.write.mode("overwrite").parquet(f"{root}/scores/batch={batch_id}")
            checked.where(F.col("status") == "rejected").select("request_id", "received_at", "customer_id", "reason").write.mode(
                "overwrite").parquet(f"{root}/rejects/batch={batch_id}")
        finally:
            checked.unpersist()

    return start_once_each(requests, write, root, **trigger)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score scoring requests as they arrive; returns the accumulated scores."""
    from churnwise.plans import models as pm
    root = job_dir(spark, data_dir, "streams", "score_requests")
    _run(start_scoring(stream_table(spark, data_dir, "scoring_requests"), pm.saved_model(spark, data_dir, "churn"),
                       pm.saved_model(spark, data_dir, "value"), root, availableNow=True))
    return spark.read.schema(SCORES).parquet(f"{root}/scores/batch=*")


def _batches_before(spark: SparkSession, root: str, batch_id: int, schema,
                    id_col: str | None = None, id_range: tuple | None = None) -> DataFrame | None:
    """Rows committed by batches before ``batch_id`` (per-batch folders ``batch=<n>``).

    With ``id_range`` only rows whose ``id_col`` lies in it are read: an earlier copy of an id
    in the current batch must lie in the batch's own id range, so the filter is exact, and it
    reaches the Parquet scan, where files of other id ranges are skipped by their statistics.
    """
    if not path_exists(spark, root):
        return None
    df = spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch=*")
    df = df.where(F.col("batch") < batch_id)
    if id_range is not None:
        lo, hi = id_range
        if lo is None:
            return df.limit(0)
        df = df.where(F.col(id_col).between(lo, hi))
    return df


def _id_range(batch: DataFrame, id_col: str) -> tuple:
    r = batch.agg(F.min(id_col), F.max(id_col)).collect()[0]
    return r[0], r[1]


def start_ingest(events: DataFrame, customers: DataFrame, as_of: dt.datetime, root: str, **trigger: object) -> StreamingQuery:
    """Start ingesting the stream ``events`` into the tables ``clean`` and ``quarantine`` under ``root``."""
    spark, ev_schema = events.sparkSession, declared_schema("usage_events")
    seen_schema = "event_id BIGINT, batch BIGINT"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        seen = _batches_before(spark, f"{root}/seen", batch_id, seen_schema, "event_id",
                               _id_range(batch, "event_id"))
        checked = validate_events(batch, customers, as_of)
        if seen is not None:
            earlier = seen.select("event_id").distinct().withColumn("_earlier", F.lit(True))
            checked = (checked.join(earlier, "event_id", "left")
                       .withColumn("status", F.when(F.col("_earlier"), F.lit("quarantined"))
                                   .otherwise(F.col("status")))
                       .withColumn("reason", F.when(F.col("_earlier"), F.lit("duplicate"))
                                   .otherwise(F.col("reason"))).drop("_earlier"))
        checked = checked.persist()
        checked.where(F.col("status") == "clean").select(*ev_schema.fieldNames()).write.mode(
            "overwrite").parquet(f"{root}/clean/batch={batch_id}")
        checked.where(F.col("status") == "quarantined").drop("status").write.mode(
            "overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        checked.select("event_id").distinct().sortWithinPartitions("event_id").write.mode(
            "overwrite").parquet(f"{root}/seen/batch={batch_id}")
        checked.unpersist()

    return (events.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger).start())


def stream_event_ingest(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest usage events as a stream into a clean table and a quarantine table."""
    root = job_dir(spark, data_dir, "streams", "event_ingest")
    _run(start_ingest(stream_table(spark, data_dir, "usage_events", max_files_per_trigger),
                      read_table(spark, data_dir, "subscribers"), as_of, root, availableNow=True))
    return spark.read.schema(declared_schema("usage_events")).parquet(f"{root}/clean/batch=*")


FACT_SCHEMA = ("kind STRING, id BIGINT, customer_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, "
               "amount DECIMAL(12,2), ingested_at TIMESTAMP_NTZ")


def _facts(events: DataFrame, payments: DataFrame) -> DataFrame:
    ev = events.select(F.lit("event").alias("kind"), F.col("event_id").alias("id"), "customer_id",
                       F.col("event_ts").alias("ts"), "event_type",
                       F.lit(None).cast("decimal(12,2)").alias("amount"), "ingested_at")
    pay = payments.select(F.lit("payment").alias("kind"), F.col("transaction_id").alias("id"),
                          "customer_id", F.col("transaction_ts").alias("ts"),
                          F.lit(None).cast("string").alias("event_type"), "amount", "ingested_at")
    return ev.unionByName(pay)


def _features_for(subscribers: DataFrame, facts: DataFrame, as_of: dt.datetime) -> DataFrame:
    ev = facts.where(F.col("kind") == "event").select(
        F.col("id").alias("event_id"), "customer_id", F.col("ts").alias("event_ts"), "event_type")
    pay = facts.where(F.col("kind") == "payment").select(
        F.col("id").alias("transaction_id"), "customer_id", F.col("ts").alias("transaction_ts"), "amount")
    return feat.rfm_features(subscribers, ev, pay, as_of).select(*MART_COLUMNS, "engagement_score")


MART_SCHEMA = ("customer_id BIGINT, signup_date DATE, plan STRING, region STRING, tenure_days INT, "
               "recency_days INT, frequency_30d BIGINT, events_7d BIGINT, events_prev_7d BIGINT, "
               "event_type_breadth BIGINT, support_events_90d BIGINT, usage_trend DOUBLE, "
               "monetary_30d DOUBLE, monetary_90d DOUBLE, transactions_90d BIGINT, "
               "avg_order_value_90d DOUBLE, engagement_score DOUBLE")


def streaming_feature_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the unlabelled mart current while events and payments stream in."""
    root = job_dir(spark, data_dir, "streams", "feature_refresh")
    subscribers = dedupe.current_subscribers(read_table(spark, data_dir, "subscribers"))
    store_schema = FACT_SCHEMA + ", batch BIGINT"
    mart_root = f"{root}/mart"
    if not list_versions(spark, mart_root):
        empty = small_frame(spark, [], FACT_SCHEMA)
        write_new_version(spark, _features_for(subscribers, empty, as_of), mart_root)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = dedupe.keep_one_per_key(batch, ["kind", "id"], "ingested_at")
        stored = _batches_before(spark, f"{root}/facts", batch_id, store_schema, "id",
                                 _id_range(batch, "id"))
        if stored is not None:
            new = new.join(stored.select("kind", "id").distinct(), ["kind", "id"], "left_anti")
        new.sortWithinPartitions("id").write.mode("overwrite").parquet(f"{root}/facts/batch={batch_id}")
        all_facts = spark.read.schema(store_schema).option("basePath", f"{root}/facts").parquet(
            f"{root}/facts/batch=*").where(F.col("batch") <= batch_id).drop("batch")
        touched = (spark.read.parquet(f"{root}/facts/batch={batch_id}").select("customer_id")
                   .where(F.col("customer_id").isNotNull()).distinct())
        changed_subs = subscribers.join(touched, "customer_id", "left_semi")
        changed_facts = all_facts.join(touched, "customer_id", "left_semi")
        fresh = _features_for(changed_subs, changed_facts, as_of)
        current = read_current_version(spark, mart_root, StructType.fromDDL(MART_SCHEMA))
        kept = current.join(touched, "customer_id", "left_anti")
        write_new_version(spark, kept.unionByName(fresh), mart_root)

    facts = _facts(stream_table(spark, data_dir, "usage_events", max_files_per_trigger),
                   stream_table(spark, data_dir, "payments", max_files_per_trigger))
    q = (facts.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    mart = read_current_version(spark, mart_root, StructType.fromDDL(MART_SCHEMA))
    # Subscribers can be new or changed without any event or payment that would have refreshed them.
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("customer_id", "signup_date", "plan", "region")]
    stale = subscribers.alias("s").join(mart.alias("m"), same, "left_anti")
    if not stale.isEmpty():
        facts = spark.read.schema(store_schema).option("basePath", f"{root}/facts").parquet(f"{root}/facts/batch=*").drop("batch")
        fresh = _features_for(stale, facts.join(stale.select("customer_id"), "customer_id", "left_semi"), as_of)
        write_new_version(spark, mart.join(stale, "customer_id", "left_anti").unionByName(fresh), mart_root)
        mart = read_current_version(spark, mart_root, StructType.fromDDL(MART_SCHEMA))
    return mart.select("customer_id", *MART_COLUMNS[5:], "tenure_days", "engagement_score")

"""Health of the scoring service: requests and rejections per hour, kept current by a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.operators.requests import validate_requests
from churnwise.session import job_dir
from churnwise.sources.files import path_exists
from churnwise.streaming import jobs
from churnwise.streaming.restarts import REQUEST_DELIVERIES
from churnwise.streaming.sources import stream_table

COUNTS = "hour TIMESTAMP_NTZ, reason STRING, requests BIGINT, batch BIGINT"


def start_counting(requests: DataFrame, root: str, **trigger: object) -> StreamingQuery:
    """Start counting the stream ``requests`` per hour and outcome in the table under ``root``.

    The table is small (a row per hour and reason), so each micro-batch writes it anew: the counts after
    the batch before, plus its own. Two copies take turns. A repeated batch starts from the same copy as
    the first time and overwrites the other, so a stop at any point neither loses nor repeats a request.
    """
    spark = requests.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz")
        counts = validate_requests(batch).groupBy(hour.alias("hour"), "reason").agg(F.count(F.lit(1)).alias("requests"))
        if batch_id:
            before = spark.read.schema(COUNTS).parquet(f"{root}/counts-{(batch_id - 1) % 2}")
            counts = counts.unionByName(before.drop("batch"))
        (counts.groupBy("hour", "reason").agg(F.sum("requests").alias("requests")).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{root}/counts-{batch_id % 2}"))

    return jobs.start_once_each(requests, update, root, **trigger)


def hourly_health(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table under ``root`` as of the last finished micro-batch; it can be read while requests stream in."""
    copies = [f"{root}/counts-{k}" for k in range(2) if path_exists(spark, f"{root}/counts-{k}/_SUCCESS")]
    counts = spark.read.schema(COUNTS).parquet(*copies)
    counts = counts.where(F.col("batch") == F.lit(counts.agg(F.max("batch")).first()[0]))
    rejected = F.col("reason").isNotNull()
    # the smallest of (-requests, reason) is the most frequent reason, and of equal ones the first by name
    main = F.min(F.when(rejected, F.struct((-F.col("requests")).alias("n"), "reason")))
    return counts.groupBy("hour").agg(
        F.sum("requests").alias("requests"), F.coalesce(F.sum(F.when(rejected, F.col("requests"))), F.lit(0)).alias("rejected"),
        main["reason"].alias("main_reason")).select(
        "hour", "requests", "rejected", (F.col("rejected") / F.col("requests")).alias("rejection_rate"), "main_reason")


def scoring_service_health(spark: SparkSession, data_dir: str, deliveries: Sequence[str] = tuple(REQUEST_DELIVERIES),
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests, rejections and the main reason for them per hour, after all ``deliveries``.

    The deliveries are one stream with one checkpoint: each is read to its end before the next, so of
    copies with different content the one delivered first counts. Run again, it reads only new files.
    """
    root = job_dir(spark, data_dir, "streams", "service_health")
    for name in deliveries:
        requests = stream_table(spark, data_dir, name, max_files_per_trigger, like="scoring_requests")
        jobs._run(start_counting(requests, root, availableNow=True))
    return hourly_health(spark, root)

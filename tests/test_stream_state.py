"""How many state stores a scoring stream keeps."""

from churnwise.streaming import jobs


def test_a_stream_keeps_no_more_stores_than_cores(spark, tmp_path):
    before, cores = spark.conf.get(jobs.PARTITIONS), spark.sparkContext.defaultParallelism
    spark.conf.set(jobs.PARTITIONS, str(3 * cores))
    try:
        seen = []
        spark.range(20).selectExpr("id % 7 AS request_id").write.parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("request_id BIGINT").parquet(str(tmp_path / "in"))
        jobs._run(jobs.start_once_each(stream, lambda batch, _: seen.extend(r[0] for r in batch.collect()), str(tmp_path / "out"), availableNow=True))
        assert sorted(seen) == list(range(7)) and spark.conf.get(jobs.PARTITIONS) == str(3 * cores)
        assert len([p for p in (tmp_path / "out/checkpoint/state/0").iterdir() if p.name.isdigit()]) == cores
    finally:
        spark.conf.set(jobs.PARTITIONS, before)

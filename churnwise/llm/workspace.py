"""Intermediate tables of multi-pass jobs, kept in the shared folder of the session."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import work_root


class Workspace:
    """Tables that one run of a job writes between its passes.

    A stored table cuts the lineage: a lost executor costs the tasks it ran, not the passes
    before. The tables lie under ``spark.checkpoint.dir``, in a new folder for each run.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{work_root(spark)}/llm/{job}-{uuid.uuid4().hex}"
        self._stored: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the stored rows."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._stored.add(name)
        self._release_shuffles()
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Delete a table that this run stored and no longer reads."""
        self._stored.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _release_shuffles(self) -> None:
        """Let Spark delete the shuffle files behind a stored table now.

        Spark deletes them when the driver's heap is collected, which a quiet driver may put off
        until the executors' disks are full.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

"""File sinks: JSON reports, CSV exports and versioned tables.

Reports are DataFrames written by the executors as JSON lines and read back with a declared
schema, so nothing is funnelled through the driver. Versioned tables give upserts without a
table format: each merge writes a complete new version folder and only then becomes current,
so a failed merge leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_json_report(df: DataFrame, path: str) -> None:
    """Overwrite a JSON-lines report; nulls are written explicitly so they read back as nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report back with its declared schema (no inference)."""
    return spark.read.schema(schema).json(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export with one header line per file; nulls stay empty fields and white
    space around values stays."""
    (df.write.mode("overwrite").option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.option("header", "true").schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with inferred column types (one extra pass over the files)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    """Versions of a versioned table (folders ``v<number>``); a committed one holds ``_SUCCESS``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if not committed or fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def read_current_version(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    versions = list_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v{versions[-1]:08d}")


def write_new_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version; it becomes current once the write has committed.

    Numbers of failed writes aren't used again, so a write after one succeeds."""
    versions = list_versions(spark, root, committed=False)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root}/v{nxt:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the sizes and modification times of input files, so artifacts derived from
    changed inputs are never reused."""
    import hashlib
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        for st in fs.listStatus(p) if fs.getFileStatus(p).isDirectory() else [fs.getFileStatus(p)]:
            h.update(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:12]

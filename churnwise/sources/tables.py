"""Declared schemas of the input tables and readers that enforce them.

Inputs are Parquet files named ``<table>.parquet`` inside one folder. Readers compare the stored
schema with the declared one and fail on a difference instead of casting silently; the Parquet
footer is enough for that check, so no data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column names and types of every input table, in table order. Timestamps carry no
# time zone and are read as UTC instants.
DECLARED_DDL = {
    "subscribers": "customer_id BIGINT, signup_date DATE, plan STRING, region STRING, "
                   "tenure_days INT, updated_at TIMESTAMP_NTZ",
    "usage_events": "event_id BIGINT, customer_id BIGINT, event_ts TIMESTAMP_NTZ, "
                    "event_type STRING, ingested_at TIMESTAMP_NTZ",
    "payments": "transaction_id BIGINT, customer_id BIGINT, transaction_ts TIMESTAMP_NTZ, "
                "amount DECIMAL(12,2), ingested_at TIMESTAMP_NTZ",
    "ab_assignments": "experiment_id STRING, customer_id BIGINT, variant STRING, converted INT, "
                      "segment_hint STRING, logged_at TIMESTAMP_NTZ",
    "modeling_table": "customer_id BIGINT, recency_days INT, frequency_30d BIGINT, "
                      "monetary_30d DOUBLE, engagement_score DOUBLE, usage_trend DOUBLE, "
                      "tenure_days INT, plan STRING, region STRING, churn_30d INT, "
                      "next_30d_revenue DOUBLE, next_30d_orders INT",
    "scoring_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, customer_id BIGINT, "
                        "payload STRING",
}

INPUT_TABLES = list(DECLARED_DDL)

# Declared keys: primary key columns of each table.
PRIMARY_KEYS = {
    "subscribers": ["customer_id"],
    "usage_events": ["event_id"],
    "payments": ["transaction_id"],
    "ab_assignments": ["experiment_id", "customer_id"],
    "modeling_table": ["customer_id"],
    "scoring_requests": ["request_id"],
}


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not have its declared columns and types."""


def declared_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(DECLARED_DDL[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def schema_matches(stored: T.StructType, name: str) -> bool:
    return _shape(stored) == _shape(declared_schema(name))


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table; with ``check`` a stored schema that differs is an error."""
    df = spark.read.parquet(table_path(data_dir, name))
    if check and name in DECLARED_DDL and not schema_matches(df.schema, name):
        raise SchemaMismatchError(
            f"{name}: stored schema {_shape(df.schema)} differs from declared "
            f"{_shape(declared_schema(name))}")
    return df


def read_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                register: bool = False) -> dict[str, DataFrame]:
    """Read several tables; with ``register`` each becomes a temporary view under its name."""
    out = {}
    for name in names or INPUT_TABLES:
        df = read_table(spark, data_dir, name)
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out

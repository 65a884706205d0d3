"""Small tables built from literals.

Parameter lists and bounded results (a row per feature, per candidate model, per requested id)
become DataFrames made of literal expressions, so they live in the JVM plan: scanning them
needs no Python worker, and they broadcast trivially. Only use this for tables whose size is
bounded by parameters or models, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def small_frame(spark: SparkSession, rows: Sequence[Sequence], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (DDL or StructType), built from literals."""
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [F.struct(*[(F.lit(v) if v is not None else F.lit(None)).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, st.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))

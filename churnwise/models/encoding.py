"""Model rows, deterministic splits and the feature encoding.

The encoding is fitted on training rows only and frozen into a ``PipelineModel`` (a
``SQLTransformer`` holding the means, deviations and category lists, then a
``VectorAssembler``), so a saved model scores raw feature rows anywhere. Unseen categories
encode as all zeros.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import clean_label, is_finite, unit_hash

NUMERIC_INPUTS = ["recency_days", "frequency_30d", "monetary_30d", "engagement_score",
                  "usage_trend", "tenure_days"]
CATEGORICAL_INPUTS = ["plan", "region"]
SPLIT_BUCKETS = 1024
# Upper bound on distinct category values one-hot encoded; the lists are held by the driver.
MAX_CATEGORIES = 10_000


def valid_rows(df: DataFrame, label: str | None = None,
               categorical: bool = True) -> DataFrame:
    """Rows whose six numeric inputs are non-null and finite, plan and region non-null (with
    ``categorical``), and the label non-null (when given)."""
    cond = F.lit(True)
    for c in NUMERIC_INPUTS:
        cond = cond & is_finite(c)
    if categorical:
        for c in CATEGORICAL_INPUTS:
            cond = cond & F.col(c).isNotNull()
    if label:
        cond = cond & F.col(label).isNotNull()
    return df.where(cond)


def stratified_split(valid: DataFrame, label: str = "churn_30d", salt: str = "split",
                     test_share: float = 0.25) -> DataFrame:
    """Add ``split``: within each label value, customers in ascending (u(salt, id), id) go to
    test until the test rows reach ceil(test_share * rows of that value); a customer's rows stay
    together.

    The running row count is exact but never runs in one task: customers are bucketed by u, bucket
    totals (a few thousand rows) give each bucket's offset, and the running sum runs per bucket.
    """
    per_cust = (valid.groupBy(label, "customer_id").agg(F.count(F.lit(1)).alias("k"))
                .withColumn("u", unit_hash(salt, F.col("customer_id")))
                .withColumn("b", F.least(F.floor(F.col("u") * SPLIT_BUCKETS).cast("int"),
                                         F.lit(SPLIT_BUCKETS - 1))))
    totals = per_cust.groupBy(label, "b").agg(F.sum("k").alias("bk"))
    before = Window.partitionBy(label).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(label, "b", F.coalesce(F.sum("bk").over(before), F.lit(0)).alias("off"),
                            F.sum("bk").over(Window.partitionBy(label)).alias("label_rows"))
    within = Window.partitionBy(label, "b").orderBy("u", "customer_id").rowsBetween(
        Window.unboundedPreceding, -1)
    # offsets: at most (label values x SPLIT_BUCKETS) rows
    ranked = per_cust.join(F.broadcast(offsets), [label, "b"]).withColumn(
        "rows_before", F.col("off") + F.coalesce(F.sum("k").over(within), F.lit(0)))
    target = F.ceil(F.col("label_rows") * F.lit(test_share))
    sides = ranked.select(label, "customer_id", F.when(F.col("rows_before") < target, F.lit("test"))
                          .otherwise(F.lit("train")).alias("split"))
    return valid.join(sides, [label, "customer_id"])


def random_split(valid: DataFrame, salt: str = "split:value", test_share: float = 0.25) -> DataFrame:
    """Add ``split``: test when u(salt, customer_id) < test_share, so a customer's rows share a side."""
    return valid.withColumn("split", F.when(unit_hash(salt, F.col("customer_id")) < test_share,
                                            F.lit("test")).otherwise(F.lit("train")))


# Encoded columns are named _enc_n_<input> for numbers and _enc_c_<input>_<hex of the value>
# for categories, so any category text gives a plain column name and the name maps back.
ENCODED_PREFIX = "_enc_"


def _column(name: str, value: str | None = None) -> str:
    if value is None:
        return f"{ENCODED_PREFIX}n_{name}"
    return f"{ENCODED_PREFIX}c_{name}_{value.encode('utf-8').hex()}"


def _feature_of(column: str) -> str:
    body = column[len(ENCODED_PREFIX):]
    if body.startswith("n_"):
        return body[2:]
    name, hexed = body[2:].rsplit("_", 1)
    return f"{name}_{bytes.fromhex(hexed).decode('utf-8')}"


def feature_names_of(model) -> list[str]:
    """Feature names of a fitted pipeline that starts with this encoding."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [_feature_of(c) for c in assembler.getInputCols()]


def feature_inputs_of(model) -> list[str]:
    """The input behind each encoded feature of a fitted pipeline that starts with this encoding."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    bodies = [c[len(ENCODED_PREFIX):] for c in assembler.getInputCols()]
    return [b[2:] if b.startswith("n_") else b[2:].rsplit("_", 1)[0] for b in bodies]


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Encoding:
    """Frozen encoding: means and deviations of the numbers, seen categories, feature names."""

    means: list[float]
    stds: list[float]
    categories: dict[str, list[str]]

    @property
    def feature_names(self) -> list[str]:
        return [*NUMERIC_INPUTS, *[f"{c}_{v}" for c in CATEGORICAL_INPUTS for v in self.categories[c]]]

    def statement(self) -> str:
        parts = ["*"]
        for c, m, sd in zip(NUMERIC_INPUTS, self.means, self.stds):
            parts.append(f"(CAST({c} AS DOUBLE) - ({m!r})) / ({sd!r}) AS {_column(c)}")
        ws = _sql_text(" " + chr(9) + chr(10) + chr(13) + chr(12) + chr(11) + chr(160))
        for c in CATEGORICAL_INPUTS:
            clean = f"lower(btrim({c}, {ws}))"
            for v in self.categories[c]:
                parts.append(f"CASE WHEN {clean} = {_sql_text(v)} THEN 1.0 ELSE 0.0 END "
                             f"AS {_column(c, v)}")
        return "SELECT " + ", ".join(parts) + " FROM __THIS__"

    def input_columns(self) -> list[str]:
        return [_column(c) for c in NUMERIC_INPUTS] + [
            _column(c, v) for c in CATEGORICAL_INPUTS for v in self.categories[c]]

    def stages(self, output: str = "features") -> list:
        return [SQLTransformer(statement=self.statement()),
                VectorAssembler(inputCols=self.input_columns(), outputCol=output)]

    def pipeline_model(self, output: str = "features") -> PipelineModel:
        return PipelineModel(stages=self.stages(output))


def fit_encoding(train: DataFrame) -> Encoding:
    """Fit on training rows: mean and population deviation (0 counts as 1) of each number, and
    the sorted distinct cleaned plan and region values."""
    aggs = []
    for c in NUMERIC_INPUTS:
        x = F.col(c).cast("double")
        aggs += [F.avg(x), F.stddev_pop(x)]
    row = train.agg(*aggs).collect()[0]
    means = [float(row[2 * i]) for i in range(len(NUMERIC_INPUTS))]
    stds = [float(row[2 * i + 1]) if row[2 * i + 1] and not math.isclose(row[2 * i + 1], 0.0, abs_tol=0.0)
            else 1.0 for i in range(len(NUMERIC_INPUTS))]
    categories = {}
    for c in CATEGORICAL_INPUTS:
        vals = (train.select(clean_label(c).alias("v")).where(F.col("v").isNotNull()).distinct()
                .limit(MAX_CATEGORIES + 1).collect())
        if len(vals) > MAX_CATEGORIES:
            raise ValueError(f"{c} has more than {MAX_CATEGORIES} distinct values")
        categories[c] = sorted(r[0] for r in vals)
    return Encoding(means, stds, categories)


def encoded_array(df: DataFrame, features: str = "features") -> Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(features))

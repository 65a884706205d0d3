"""Uplift: what a treatment changes in a customer's chance to convert, learned from an experiment.

One logistic model holds both arms. Besides the inputs it has the arm, and the product of the arm with
each input, so the effect may differ between customers. Scoring is plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import is_finite

DAILY_INPUTS = ["recency_days", "frequency_30d", "monetary_30d", "engagement_score", "usage_trend"]
UPLIFT_INPUTS = [*DAILY_INPUTS, "days_since_signup"]


def described_customers(signup: DataFrame, history: DataFrame, first: DataFrame) -> DataFrame:
    """Each customer of ``signup`` with the inputs of two days: ``latest``, and the last one ``before``
    ``first_day`` of ``first`` (none there: null).

    Only days count whose five figures in ``history`` are all finite; of several rows for one day, the largest
    by its figures is taken. Both are null for customers without such a day or without a signup date.
    """
    usable = F.lit(True)
    for name in DAILY_INPUTS:
        usable = usable & is_finite(name)
    day, date = F.struct("snapshot_date", *[F.col(c).cast("double").alias(c) for c in DAILY_INPUTS]), F.col("snapshot_date")
    history = history.where(usable)
    # The two dates are found first, so only their rows are compared by their figures. The history is never sorted.
    dates = history.select("customer_id", "snapshot_date").join(first.hint("shuffle_hash"), "customer_id", "left").groupBy("customer_id").agg(
        F.max(date).alias("last"), F.max(F.when(date < F.col("first_day"), date)).alias("last_before"))
    days = history.join(dates.hint("shuffle_hash"), "customer_id").where((date == F.col("last")) | (date == F.col("last_before"))).groupBy("customer_id").agg(
        F.max(F.when(date == F.col("last"), day)).alias("latest"), F.max(F.when(date == F.col("last_before"), day)).alias("before"))

    def inputs(of: str) -> Column:
        age = F.datediff(f"{of}.snapshot_date", "signup_date").cast("double")
        return F.when(F.col(of).isNotNull() & F.col("signup_date").isNotNull(), F.array(*[F.col(f"{of}.{c}") for c in DAILY_INPUTS], age))

    return signup.join(days, "customer_id", "left").select("customer_id", inputs("latest").alias("latest"), inputs("before").alias("before"))


def _dampened(x: Column) -> Column:
    """Sums of money and counts have a few huge values, which would rule a linear model."""
    return F.transform(x, lambda v: F.signum(v) * F.log1p(F.abs(v)))


@dataclass
class UpliftModel:
    """``limits`` holds the smallest, largest and mean dampened value of each input in the experiment."""

    limits: list[tuple[float, float, float]]
    intercept: float
    weights: list[float]    # of the inputs, the arm, and the arm times the inputs

    def centred(self, inputs: str) -> Column:
        """Inputs as the model takes them; nobody is judged by values beyond those that the experiment saw."""
        limits = F.array(*[F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"), F.lit(mean).alias("mean")) for low, high, mean in self.limits])
        return F.zip_with(_dampened(F.col(inputs)), limits, lambda v, of: F.least(F.greatest(v, of["low"]), of["high"]) - of["mean"])

    def score(self, customers: DataFrame, inputs: str) -> DataFrame:
        """Add the chance to convert without and with the treatment, and the difference; null without inputs."""
        n = len(self.limits)

        def chance(arm: float) -> Column:
            weights = F.array(*[F.lit(w + arm * v) for w, v in zip(self.weights[:n], self.weights[n + 1:])])
            terms = F.zip_with("_x", weights, lambda v, w: v * w)
            return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(self.intercept + arm * self.weights[n]), lambda total, t: total + t)))

        return (customers.withColumn("_x", self.centred(inputs)).withColumn("conversion_without", chance(-0.5))
                .withColumn("conversion_with", chance(0.5)).withColumn("uplift", F.col("conversion_with") - F.col("conversion_without")).drop("_x"))


def fit_uplift(customers: DataFrame, inputs: str = "before") -> UpliftModel:
    """Learn from customers with their ``variant`` (control or treatment), ``converted`` (0 or 1) and inputs.

    With one arm only, the uplift is 0. Without any customer there is nothing to learn from, which is an error.
    """
    arm = F.when(F.col("variant") == "treatment", 0.5).otherwise(-0.5)
    found = customers.select(_dampened(F.col(inputs)).alias("x"), arm.alias("arm")).agg(F.count("x"), F.min("arm"), F.max("arm"), *[f(F.get("x", F.lit(i))) for i in range(len(UPLIFT_INPUTS)) for f in (F.min, F.max, F.avg)]).first()
    if not found[0]:
        raise ValueError("no customer of the experiment has usable inputs from before it")
    model = UpliftModel([tuple(found[3 + 3 * i:6 + 3 * i]) for i in range(len(UPLIFT_INPUTS))], 0.0, [])
    rows = customers.select(F.col("converted").cast("double").alias("label"), arm.alias("arm"), model.centred(inputs).alias("x")).select(
        "label", array_to_vector(F.concat("x", F.array("arm"), F.transform("x", lambda v: v * F.col("arm")))).alias("features"))
    fitted = LogisticRegression(regParam=1.0 / found[0], family="binomial", maxIter=200, tol=1e-9).fit(rows)
    weights, intercept, n = [float(w) for w in fitted.coefficients], float(fitted.intercept), len(UPLIFT_INPUTS)
    if found[1] == found[2]:  # one arm says nothing about an effect
        intercept += found[1] * weights[n]
        weights = [*[w + found[1] * v for w, v in zip(weights, weights[n + 1:])], *[0.0] * (n + 1)]
    return UpliftModel(model.limits, intercept, weights)

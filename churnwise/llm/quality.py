"""Text quality by a sparse ensemble of rules over text statistics."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace

#: Most labelled texts that the rules are learned from.
TRAINING_ROWS = 20_000
TREES, DEPTH = 24, 3
LASSO = 0.001
SEED = 11

_PUNCTUATION = ".,;:'\"-()?"
#: For each byte whether it is beyond ASCII, a-z, A-Z, 0-9, ordinary punctuation or another symbol.
_KINDS = np.array([(b > 127, 97 <= b < 123, 65 <= b < 91, 48 <= b < 58, chr(b) in _PUNCTUATION,
                    33 <= b < 127 and not chr(b).isalnum() and chr(b) not in _PUNCTUATION) for b in range(256)], float)
STATISTICS = ("log_bytes", "beyond_ascii", "lower", "upper", "digits", "punctuation", "symbols", "word_bytes",
              "top_symbol", "line_words", "repeated_lines", "repeated_words", "top_word")


def text_statistics(text: str) -> list[float]:
    """STATISTICS of a text: shares of its bytes, words and lines, all 0 if it is empty."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * len(STATISTICS)
    n, symbols = len(data), counts * _KINDS[:, 5]
    seen = Counter(words)
    return [float(np.log(n)), *(counts @ _KINDS / n).tolist(), n / len(words), float(symbols.max() / n),
            min(len(words) / len(lines), 500.0), 1 - len(set(lines)) / len(lines), 1 - len(seen) / len(words),
            max(seen.values()) / len(words)]


def _all_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(text or "") for text in texts], dtype=object)


def _statistics(text: str) -> Column:
    return F.pandas_udf(_all_statistics, "array<double>")(text)


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds on statistics: each is its number, a bound and whether it lies above."""

    bounds: tuple[tuple[int, float, bool], ...]
    weight: float = 0.0

    def holds(self, statistics: Column) -> Column:
        out = F.lit(True)
        for feature, bound, above in self.bounds:
            out &= statistics[feature] > bound if above else statistics[feature] <= bound
        return out


@dataclass(frozen=True)
class QualityRules:
    """Logistic model over rules; ``score`` is one Spark expression."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total += F.when(rule.holds(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(node, bounds: dict[tuple[int, bool], float]) -> list[Rule]:
    """A rule for each node below ``node`` of a fitted tree; of repeated bounds the tightest stays."""
    if node.numDescendants() == 0:
        return []
    feature, threshold = node.split().featureIndex(), node.split().threshold()
    out = []
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        own = bounds | {(feature, above): threshold}
        out += [Rule(tuple(sorted((f, t, a) for (f, a), t in own.items()))), *_paths(child, own)]
    return out


def fit_quality_rules(docs: DataFrame, labels: DataFrame, work: Workspace, label: str = "quality") -> QualityRules:
    """Learn the rules from the texts of ``docs`` that ``labels`` (doc_id and ``label``, 0 or 1) covers.

    Each path of a small random forest becomes a rule, and a lasso logistic regression keeps the few
    that matter. At most TRAINING_ROWS labelled documents are used, chosen by a hash of their ids.
    Null labels and ids are ignored. With one class of labels only, or none, the score is constant.
    """
    chosen = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("double").alias("label"))
              .where("doc_id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS))
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(chosen), "doc_id")
    sample = work.store(rows.select("label", _statistics("text").alias("statistics")), "sample")
    n, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        share = (good + 1) / (n + 2) if n else 0.5
        return QualityRules((), float(np.log(share / (1 - share))))
    forest = RandomForestClassifier(labelCol="label", featuresCol="x", numTrees=TREES, maxDepth=DEPTH,
                                    featureSubsetStrategy="onethird", seed=SEED)
    fitted = forest.fit(sample.select("label", array_to_vector("statistics").alias("x")))
    rules = sorted({rule for tree in fitted.trees for rule in _paths(tree._java_obj.rootNode() if hasattr(
        tree, "_java_obj") else tree._call_java("rootNode"), {})}, key=lambda r: r.bounds)
    held = F.array(*[rule.holds(F.col("statistics")).cast("double") for rule in rules])
    lasso = LogisticRegression(labelCol="label", featuresCol="x", elasticNetParam=1.0, regParam=LASSO,
                               standardization=False, maxIter=60)
    model = lasso.fit(sample.select("label", array_to_vector(held).alias("x")))
    kept = tuple(Rule(rule.bounds, float(w)) for rule, w in zip(rules, model.coefficients) if w)
    return QualityRules(kept, float(model.intercept))


def with_quality(docs: DataFrame, rules: QualityRules, column: str) -> DataFrame:
    """``docs`` with the score of each whole ``text`` in ``column``: near 1 for good texts.

    One pass without a shuffle. Null and empty texts get the score of a text whose statistics are
    all 0. A column of that name is replaced.
    """
    held = column + "_statistics"
    while held in docs.columns:
        held += "_"
    return docs.withColumn(held, _statistics("text")).withColumn(column, rules.score(F.col(held))).drop(held)

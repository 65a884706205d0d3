"""Toxicity of texts, judged after disguised words are restored by a noisy-channel model."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.workspace import Workspace

#: Letters that a sign may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
            "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Signs that may stand between the letters of one word.
GAPS = " .-_*~"
#: Costs in natural logarithms: a sign is a letter, a letter is repeated, and a gap is not what it mostly is there. That is
#: nothing between single letters, and the end of a word elsewhere.
READ, REPEATED, UNUSUAL = 1.0, 1.0, 2.0

#: Symbols of the character model: 0 for the end of a word, a-z, other letters in classes, and last all other signs.
SYMBOLS = 64
_OTHER = SYMBOLS - 1
PORTION = 1 << 20
#: Words that a task remembers, and the length from which on it doesn't.
CACHED_WORDS, LONG = 100_000, 40

#: Most labelled texts that the classifier learns from.
TRAINING_ROWS = 20_000
#: Most parts of words that the classifier weighs, and by how many standard deviations they must stand out.
CHOSEN, SURPRISE = 1000, 4.0
PENALTY, MOST_STEPS = 0.002, 60

_SPACED = re.compile(r"(?<!\S)[^\s.\-_*~](?:[ .\-_*~]{1,2}[^\s.\-_*~]){2,}(?!\S)")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
_AROUND = dict.fromkeys(map(ord, ".,;:?\"'()[]{}<>"), " ")


def _symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    if character.isalpha():
        return 27 + ord(character) % (_OTHER - 27)
    return 0 if character.isspace() else _OTHER


_KNOWN = np.array([_symbol(chr(c)) for c in range(1 << 16)], np.int64)


def _trigrams(text: str) -> np.ndarray:
    codes = np.minimum(np.frombuffer(f"  {text} ".encode("utf-32-le", "replace"), np.uint32), len(_KNOWN) - 1)
    symbols = _KNOWN[codes]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all texts of ``docs`` (text). The table has
    SYMBOLS**3 places, whatever the input's size."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for first in range(0, len(batch), 100):
                text = " ".join(text or "" for text in batch[0].slice(first, 100).to_pylist()).lower()
                for start in range(0, len(text), PORTION):
                    total += np.bincount(_trigrams(text[start:start + PORTION]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])

    found = docs.select("text").mapInArrow(counted, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SYMBOLS ** 3, np.int64)
    out[found["place"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


class Restorer:
    """Reads disguised words: the likeliest letters under a character model and the costs of disguises.

    Each character of a suspicious word has several readings. A sign may be a letter, a gap nothing,
    and so may a letter that repeats the one before it. Together they form a lattice, and the Viterbi
    algorithm finds its best path, with the last two symbols as its state.
    """

    def __init__(self, trigrams: np.ndarray):
        n = trigrams.reshape((SYMBOLS,) * 3).astype(float)
        one = (n.sum(axis=(0, 1)) + 1) / (n.sum() + SYMBOLS)
        pairs = n.sum(axis=0)
        two = (pairs + 20 * one) / (pairs.sum(axis=1, keepdims=True) + 20)
        three = (n + 20 * two) / (n.sum(axis=2, keepdims=True) + 20)
        self.costs = (-np.log(three)).astype(np.float32)
        self._prepare()

    def _prepare(self) -> None:
        self._cost = self.costs.ravel().tolist()
        self._word = lru_cache(CACHED_WORDS)(self._restored_word)

    def __getstate__(self) -> np.ndarray:
        return self.costs

    def __setstate__(self, costs: np.ndarray) -> None:
        self.costs = costs
        self._prepare()

    @staticmethod
    def _options(text: str, i: int, spaced: bool) -> list[tuple[str, float]]:
        """What character ``i`` may stand for, and the costs."""
        character = text[i]
        if character in GAPS:
            return [(" ", UNUSUAL if spaced else 0.0), ("", 0.0 if spaced else UNUSUAL)]
        out = [(character, 0.0), *((letter, READ) for letter in READINGS.get(character, ""))]
        if character == "!":
            out.append((" ", 0.0))
        # two equal letters are common, so only longer runs count as a disguise
        if character.isalpha() and text[i - 1:i] == character and character in (text[i + 1:i + 2], text[max(0, i - 2):i - 1]):
            out.append(("", REPEATED))
        return out

    def decode(self, text: str, spaced: bool = False) -> str:
        """The best reading of ``text``: a word, or ``spaced`` letters with gaps between them."""
        paths = {(0, 0): (0.0, None)}
        for i in range(len(text)):
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for letter, price in self._options(text, i, spaced):
                symbol = _symbol(letter) if letter else 0
                for (a, b), (cost, path) in paths.items():
                    if letter:
                        cost += self._cost[(a * SYMBOLS + b) * SYMBOLS + symbol]
                        a, b, path = b, symbol, (letter, path)
                    if (a, b) not in reached or cost + price < reached[a, b][0]:
                        reached[a, b] = cost + price, path
            paths = reached
        _, (_, path) = min(((cost + self._cost[(a * SYMBOLS + b) * SYMBOLS], (a, b)), (cost, path)) for (a, b), (cost, path) in paths.items())
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))

    def _restored_word(self, word: str) -> str:
        word = word.rstrip("!")
        if word.isalpha() and not _REPEATED.search(word) or not any(c.isalpha() for c in word):
            return word
        return self.decode(word)

    def _joined(self, found: re.Match) -> str:
        return self.decode(found[0], spaced=True) if any(c.isalpha() for c in found[0]) else found[0]

    def restore(self, text: str | None) -> str:
        """The words of ``text`` in lower case, with one space between them and disguises undone."""
        text = _SPACED.sub(self._joined, (text or "").lower())
        words, repeated = text.translate(_AROUND).split(), _REPEATED.search(text)
        unclear = {w for w in set(words) if not w.isalpha() or repeated and _REPEATED.search(w)}
        if unclear:
            clear = {w: self._word(w) if len(w) < LONG else self._restored_word(w) for w in unclear}
            words = [clear.get(w, w) for w in words]
        return " ".join(words)


def _parts(restored: str) -> set[str]:
    """The words of a restored text and their runs of 4 and 5 characters, where a space is an end of a word."""
    out = set()
    for word in {f" {w} " for w in restored.split()}:
        out.add(word)
        for n in (4, 5):
            out.update([word[i:i + n] for i in range(len(word) - n + 1)])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over the parts of words that restored texts hold."""

    restorer: Restorer
    parts: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def held(self, texts: pd.Series) -> Iterator[list[int]]:
        """Numbers of the parts in each text, found in one pass by an Aho-Corasick automaton."""
        automaton = ahocorasick.Automaton()
        for i, part in enumerate(self.parts):
            automaton.add_word(part, i)
        automaton.make_automaton()
        for text in texts:
            yield sorted({i for _, i in automaton.iter(f" {self.restorer.restore(text)} ")}) if self.parts else []

    def scores(self, texts: pd.Series) -> pd.Series:
        sums = np.array([self.intercept + sum(self.weights[i] for i in held) for held in self.held(texts)], float)
        return pd.Series(1 / (1 + np.exp(-sums.clip(-500, 500))))


def _telling_parts(sample: DataFrame, restorer: Restorer) -> list[str]:
    """The parts of words that toxic texts in ``sample`` (label, text) hold most clearly more often than others."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, toxic = Counter(), Counter()
            for label, text in zip(batch[0].to_pylist(), batch[1]):
                own = _parts(restorer.restore(text.as_py()))
                n.update(own)
                if label:
                    toxic.update(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.int64()), pa.array([toxic[p] for p in n], pa.int64())], names=names)

    names = ["part", "n", "toxic"]
    share = sample.agg(F.avg("label")).first()[0]
    found = sample.mapInArrow(counted, "part string, n bigint, toxic bigint").groupBy("part").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    found = found.where("toxic > 1").withColumn("surprise", surprise).where(F.col("surprise") > SURPRISE)
    return [r[0] for r in found.orderBy(F.desc("surprise"), "part").limit(CHOSEN).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, work: Workspace, label: str = "toxic") -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) which restored words make a text toxic, as ``labels`` (doc_id, ``label``) marks it.

    The character model counts all texts. The classifier learns from at most TRAINING_ROWS labelled
    texts, chosen by a hash of their ids. Null labels and ids are ignored. With one class of labels
    only, or none, all texts get the same score.
    """
    restorer = Restorer(count_trigrams(docs))
    chosen = (labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("double").alias("label"))
              .where("doc_id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS))
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(chosen), "doc_id")
    sample = work.store(rows.select("label", "text"), "sample")
    n, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not n or toxic in (0, n):
        share = (toxic + 1) / (n + 2) if n else 0.5
        return ToxicityModel(restorer, (), (), log(share / (1 - share)))
    parts = _telling_parts(sample, restorer)
    if not parts:
        return ToxicityModel(restorer, (), (), log(toxic / (n - toxic)))
    unweighed = ToxicityModel(restorer, tuple(parts), (0.0,) * len(parts), 0.0)

    def found(texts: pd.Series) -> pd.Series:
        out = np.zeros((len(texts), len(parts)))
        for row, held in zip(out, unweighed.held(texts)):
            row[held] = 1
        return pd.Series(list(out))

    rows = work.store(sample.select("label", F.pandas_udf(found, "array<double>")("text").alias("held")), "held")
    logistic = LogisticRegression(labelCol="label", featuresCol="x", regParam=PENALTY, standardization=False, maxIter=MOST_STEPS)
    model = logistic.fit(rows.select("label", array_to_vector("held").alias("x")))
    return ToxicityModel(restorer, tuple(parts), tuple(map(float, model.coefficients)), float(model.intercept))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str) -> DataFrame:
    """``docs`` with the score of each whole ``text`` in ``column``: near 1 for toxic texts.

    One pass without a shuffle. Null and empty texts score as a text without any toxic word. A column
    of that name is replaced.
    """
    return docs.withColumn(column, F.pandas_udf(model.scores, "double")("text"))

"""Collocations: the phrases of each language whose words keep company far more than chance has it."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnwise.llm.hashing import HashFilter, run_hashes, words
from churnwise.llm.workspace import Workspace

#: A-Z in lower case, and the characters that end a piece of text as line feeds.
_PLAIN = bytes(10 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b < 91 else b for b in range(256))
#: Texts longer than this are read in portions, cut where a piece ends.
PORTION = 1 << 20
#: Different words that a task counts before it passes them on.
HELD_WORDS = 300_000
#: Different phrases that a task counts before it passes them on.
HELD_RUNS = 1 << 20
#: Phrases that one task ranks.
RANKED_PER_TASK = 100_000
_UNLIMITED = 1 << 62


def _portions(text: str | None) -> Iterator[bytes]:
    data = (text or "").encode().translate(_PLAIN)
    while len(data) > PORTION:
        cut = data.find(b"\n", PORTION) + 1 or len(data)
        yield data[:cut]
        data = data[cut:]
    yield data


def _word_hashes(data: bytes, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; the same word of another language has another hash."""
    starts, _, hashes = words(data)
    return starts, hashes ^ np.uint64(xxh64_intdigest(lang.encode()))


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word and f, its occurrences, over ``docs`` (lang, text). The null word counts all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1]):
                own = held[lang]
                for data in _portions(text.as_py()):
                    own.update(data.split())
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from passed_on(held)
        yield from passed_on(held)

    def passed_on(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, own in held.items():
            texts, counts = [None, *(w.decode() for w in own)], [own.total(), *own.values()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(texts)), pa.array(texts, pa.string()), pa.array(counts)], names=names)
        held.clear()

    names = ["lang", "word", "f"]
    return docs.mapInArrow(counted, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f"))


def _hash_of_word(lang: Column, word: Column) -> Column:
    def hashed(langs: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([int(_word_hashes(t.encode(), g)[1].view(np.int64)[0]) for g, t in zip(langs, texts)], dtype="int64")
    return F.pandas_udf(hashed, "bigint")(lang, word)


def _encode(docs: DataFrame, frequent: HashFilter) -> DataFrame:
    """Each text as the hashes of its frequent words, with 0 wherever a phrase can't go on, and the mark of the share of texts it belongs to."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = np.uint64(xxh64_intdigest(str(TaskContext.get().partitionId()))).view(np.int64)
        for batch in batches:
            rows = []
            for lang, text in zip(batch[0].to_pylist(), batch[1]):
                for data in _portions(text.as_py()):
                    starts, hashes = _word_hashes(data, lang)
                    piece = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
                    breaks = np.concatenate([np.zeros(1, np.int64), np.cumsum(piece[1:] != piece[:-1])]) if len(starts) else starts
                    out = np.zeros(len(starts) + (breaks[-1] if len(breaks) else 0) + 1, np.uint64)
                    out[np.arange(len(starts)) + breaks] = np.where(frequent.holds(hashes), hashes, 0)
                    rows.append(out[(out != 0) | np.concatenate([[False], out[:-1] != 0])])
            ends = np.cumsum([0, *map(len, rows)])
            values = np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)), pa.array(np.full(len(rows), mark))], names=["words", "mark"])

    return docs.mapInArrow(encoded, "words array<bigint>, mark bigint")


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.int64]]:
    """Encoded words in portions of whole texts of one mark, and the mark."""
    for batch in batches:
        ends = batch[0].offsets.to_numpy()
        values = batch[0].values.to_numpy(zero_copy_only=False).view(np.uint64)
        marks = batch[1].to_numpy()
        cuts = np.unique(np.concatenate([np.searchsorted(ends, np.arange(ends[0], ends[-1], PORTION), "right") - 1, np.flatnonzero(marks[1:] != marks[:-1]) + 1]))
        for a, b in zip(cuts, [*cuts[1:], len(ends) - 1]):
            yield values[ends[a]:ends[b]], marks[a]


def _whole(words: np.ndarray, length: int) -> np.ndarray:
    """Whether each run of ``length`` encoded words is one piece."""
    zeros = np.concatenate([[0], np.cumsum(words == 0)])
    return zeros[length:] == zeros[:-length]


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray], marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash once, with the sum of its counts and one of its marks."""
    every, which = np.unique(np.concatenate(hashes), return_inverse=True)
    mark = np.zeros(len(every), np.int64)
    mark[which] = np.concatenate(marks)
    return every, np.bincount(which, np.concatenate(counts), len(every)).astype(np.int64), mark


def _count_runs(texts: DataFrame, length: int, open_now: HashFilter, open_before: HashFilter, shorter: HashFilter | None) -> DataFrame:
    """hash, f, the occurrences, and the mark of some texts that hold it, of the phrases of ``length`` words that this expansion of the frontier reaches.

    It reaches phrases that start or end with a word that is open now and wasn't before. A phrase is
    passed over if one of its two parts that are a word shorter was counted and isn't frequent. Tasks
    add up what they count before they pass it on, by hash alone, since most of it is rare.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, marks = [], [], []
        for own, mark in _encoded(batches):
            if len(own) < length:
                continue
            runs, whole = run_hashes(own, length), _whole(own, length)
            now, before = open_now.holds(own), open_before.holds(own)
            first, last = slice(0, len(runs)), slice(length - 1, len(own))
            whole &= (now[first] | now[last]) & ~(before[first] | before[last])
            if shorter is not None:
                part = shorter.holds(run_hashes(own, length - 1)) | ~(now[: len(runs) + 1] | now[length - 2:])
                whole &= part[:-1] & part[1:]
            found, n = np.unique(runs[whole], return_counts=True)
            hashes.append(found)
            counts.append(n)
            marks.append(np.full(len(found), mark))
            if sum(map(len, hashes)) > HELD_RUNS:
                hashes, counts, marks = ([x] for x in _summed(hashes, counts, marks))
                if len(hashes[0]) > HELD_RUNS // 2:
                    yield passed_on(hashes[0], counts[0], marks[0])
                    hashes, counts, marks = [], [], []
        if hashes:
            yield passed_on(*_summed(hashes, counts, marks))

    def passed_on(found: np.ndarray, n: np.ndarray, mark: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(mark)], names=["hash", "f", "mark"])

    return texts.mapInArrow(counted, "hash bigint, f bigint, mark bigint").groupBy("hash").agg(F.sum("f").alias("f"), F.min("mark").alias("mark"))


def _spellings(texts: DataFrame, longest: int, frequent: DataFrame) -> DataFrame:
    """The hash and ``phrase``, the hashes of the words, of each phrase of ``frequent`` (hash, mark), and of a few others.

    Phrases of all lengths are spelled in one pass. Only texts with the phrase's mark spell it, so the rows
    are about as many as the phrases, however many texts hold them.
    """
    wanted = HashFilter(frequent.select("hash"))
    here = HashFilter(frequent.select(F.shiftrightunsigned("hash", 25).bitwiseXOR(F.col("mark"))))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {length: np.zeros(0, np.uint64) for length in range(2, longest + 1)}
        for own, mark in _encoded(batches):
            for length, before in known.items():
                runs = run_hashes(own, length)
                at = np.flatnonzero(_whole(own, length))
                at = at[wanted.holds(runs[at])]
                at = at[here.holds((runs[at] >> np.uint64(25)) ^ mark.view(np.uint64))]
                found, which = np.unique(runs[at], return_index=True)
                new = ~np.isin(found, before, assume_unique=True)
                if new.any():
                    known[length] = np.concatenate([before[-HELD_RUNS:], found[new]])
                    words = own.view(np.int64)[at[which[new], None] + np.arange(length)]
                    phrase = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * length, pa.int32()), pa.array(words.ravel()))
                    yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), phrase], names=["hash", "phrase"])

    return texts.mapInArrow(spelled, "hash bigint, phrase array<bigint>")


def _spell(texts: DataFrame, longest: int, frequent: DataFrame) -> DataFrame:
    """``frequent`` (length, hash, f, mark) with ``phrase``, the hashes of its words, instead of length and mark."""
    rows = _spellings(texts, longest, frequent).distinct().withColumn("length", F.size("phrase"))
    return rows.join(frequent, ["length", "hash"]).select("phrase", "f")


def _scored(phrases: DataFrame, single: DataFrame, open_words: DataFrame, percent: int) -> DataFrame:
    """The phrases between open words, with their lowest-scoring cut, that no longer phrase replaces."""
    ends = open_words.select("hash", "lang", "n")
    # Phrases that differ in the language differ in every hash, so one end tells the language.
    own = (phrases.join(ends, F.col("phrase")[0] == F.col("hash")).drop("hash")
           .join(ends.select(F.col("hash").alias("end")), F.element_at("phrase", -1) == F.col("end"), "left_semi"))
    size = F.size("phrase")
    parts = own.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    known = phrases.unionByName(single.select(F.array("hash").alias("phrase"), "f"))
    parts = parts.withColumnRenamed("f", "a").join(known.select(F.col("phrase").alias("left"), F.col("f").alias("l")), "left").join(
        known.select(F.col("phrase").alias("right"), F.col("f").alias("r")), "right")
    wide = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({wide(1000)} * a * n) div ({wide('l')} * r)")
    cut = parts.groupBy("lang", "n", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.where(size > 2)
    longer = longer.select(F.slice("phrase", 1, size - 1).alias("phrase"), "f").unionByName(
        longer.select(F.slice("phrase", 2, size - 1).alias("phrase"), "f")).groupBy("phrase").agg(F.max("f").alias("longest"))
    return cut.join(longer, "phrase", "left").where(
        F.col("longest").isNull() | (F.col("longest") * 100 < F.col("a") * percent)).select("lang", "n", "phrase", "a", "cut.*")


def _first_of_each(rows: DataFrame, top: int, *order: Column) -> DataFrame:
    """Rows that at most ``top`` - 1 rows of their language precede, so that ties stay."""
    slices = 1 + rows.count() // RANKED_PER_TASK
    for by in ([F.pmod(F.xxhash64("phrase"), F.lit(slices))] if slices > 1 else []), []:
        rows = rows.withColumn("place", F.rank().over(Window.partitionBy("lang", *by).orderBy(*order))).where(F.col("place") <= top).drop("place")
    return rows


def mine_phrases(docs: DataFrame, work: Workspace, longest: int = 5, least: int = 100, top: int = 2000, percent: int = 100) -> DataFrame:
    """The ``top`` best phrases of each language in ``docs`` (lang, text), with their counts and scores.

    Phrases are runs of 2 to ``longest`` words inside a piece of text; pieces end at .,;:!? and line
    ends, words at spaces and tabs, and A-Z count as a-z. A phrase that occurs a times (at least
    ``least``), cut into parts that occur l and r times, scores floor(1000 * a * n / (l * r)), where n
    counts the words of the language; its worst cut decides. Phrases are left out if a longer one that
    holds them occurs at least ``percent`` % as often.

    The search is best-first with bounds. A part of a phrase occurs at least as often as the phrase,
    so none that starts or ends with a word of f occurrences scores over 1000 * n / f. The rarest of
    the frequent words open first and phrases grow from them word by word, as long as their shorter
    parts are frequent. The score at place ``top`` then tells which other words could still lead to as
    good a phrase. Those open next, until none is left, so the result is that of a full search.

    Words and phrases are compared by 64-bit hashes. Null languages count as "und", null texts as
    empty, repeated rows as often as they occur. Returns lang, rank, phrase, a, l, r, n and score;
    ties go to the more frequent, then to the first phrase by its bytes.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")), "text")
    counts = work.store(count_words(docs).where(f"word is null or f >= {least}"), "words")
    totals = counts.where("word is null").select("lang", F.col("f").alias("n"))
    single = work.store(counts.where("word is not null").join(totals, "lang").withColumn(
        "hash", _hash_of_word(F.col("lang"), F.col("word"))), "frequent")
    texts = work.store(_encode(docs, HashFilter(single.select("hash"))), "texts")
    # Words are opened in steps of a factor of 2; the first opening takes about twice as many as phrases are wanted.
    octaves = single.groupBy("lang", F.floor(F.log2(F.col("f") / least)).alias("octave")).agg(F.count("*").alias("words"), F.max("f").alias("limit"))
    reached = F.sum("words").over(Window.partitionBy("lang").orderBy("octave")) - F.col("words")
    limits = octaves.withColumn("reached", reached).where(F.col("reached") < 2 * top).groupBy("lang").agg(F.max("limit").alias("limit"))
    phrases, open_before, n = None, HashFilter(), 0
    frequent: dict[int, DataFrame] = {}  # hashes of the phrases found so far, by their length
    while True:
        limits = work.store(limits, f"limits-{n}")
        open_words = single.join(limits, "lang").where("f <= limit")
        open_now = HashFilter(open_words.select("hash"))
        for length in range(2, longest + 1):
            shorter = None if length == 2 else HashFilter(frequent[length - 1])
            counted = work.store(_count_runs(texts, length, open_now, open_before, shorter).where(f"f >= {least}"), f"counts-{n}-{length}")
            frequent[length] = frequent[length].unionByName(counted.select("hash")) if n else counted.select("hash")
            counted = counted.withColumn("length", F.lit(length))
            found = counted if length == 2 else found.unionByName(counted)
        new = work.store(_spell(texts, longest, found), f"phrases-{n}")
        phrases = phrases.unionByName(new) if n else new
        scored = work.store(_scored(phrases, single, open_words, percent), f"scored-{n}")
        best = _first_of_each(scored, top, F.desc("score"), F.desc("a"))
        last = best.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("score"))
        needed = F.when(F.col("found") >= top, F.floor(F.expr("cast(1000 as decimal(38, 0)) * n div greatest(score, 1)"))).otherwise(_UNLIMITED)
        wanted = totals.join(last, "lang", "left").select("lang", F.coalesce(needed, F.lit(_UNLIMITED)).cast("bigint").alias("needed"))
        closed = single.join(limits, "lang").join(wanted, "lang").where("f > limit and f <= needed")
        if closed.isEmpty():
            break
        limits = limits.join(wanted, "lang").select("lang", F.greatest("limit", "needed").alias("limit"))
        open_before, n = open_now, n + 1
    spelled = (best.select("*", F.posexplode("phrase").alias("place", "hash")).join(single.select("hash", "word"), "hash")
               .groupBy("lang", "phrase", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled")))
    spelled = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelled.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")

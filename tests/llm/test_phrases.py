"""Phrases against a full count of all runs of words, over made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from churnwise.llm import phrases
from churnwise.llm.hashing import HashFilter, run_hashes
from churnwise.llm.phrases import _spellings, mine_phrases
from churnwise.llm.workspace import Workspace


def _full_search(rows, longest, least, top, percent):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        n, kept = sum(c for p, c in f.items() if len(p) == 1), []
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        for p in frequent:
            if any(len(q) > len(p) and f[q] * 100 >= f[p] * percent and any(q[i:i + len(p)] == p for i in range(len(q))) for q in frequent):
                continue
            score, _, left, right = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top,percent,longest", [(1000, 100, 5), (8, 100, 5), (3, 70, 3)])
def test_phrases_are_those_of_a_full_search(spark, monkeypatch, top, percent, longest):
    monkeypatch.setattr(phrases, "PORTION", 400)  # long texts are cut into portions
    monkeypatch.setattr(phrases, "RANKED_PER_TASK", 20)
    rng = random.Random(top)
    vocabulary = [f"w{i}" for i in range(150)] + ["Élan", "naïve", "A|b", "the"]
    weights = [1 / (i + 1) for i in range(150)] + [0.05] * 3 + [2]
    fixed = [" ".join(rng.choices(vocabulary, k=rng.randrange(2, 8))) for _ in range(25)]
    rows = []
    for _ in range(250):
        text = ""
        while rng.random() < 0.97:
            text += rng.choice(fixed) if rng.random() < 0.4 else rng.choices(vocabulary, weights)[0]
            text += rng.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n", " THE "])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows += [("en", None), ("en", ""), ("xx", "a a a a a a a a a a a a a a a"), ("yy", "a b c"), *rows[:9]]
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(6)
    got = mine_phrases(df, Workspace(spark, "t"), longest, 8, top, percent).collect()
    assert sorted(tuple(r) for r in got) == _full_search(rows, longest, 8, top, percent)


def test_a_phrase_is_spelled_once_however_many_tasks_hold_it(spark):
    docs = spark.createDataFrame([("en", "one two three four")] * 800, "lang string, text string").repartition(8)
    work = Workspace(spark, "t")
    every = HashFilter()
    every.bits[:] = ~every.bits
    texts = work.store(phrases._encode(docs, every), "texts")
    counts = work.store(phrases._count_runs(texts, 2, every, HashFilter(), None), "counts")
    assert [r.f for r in counts.collect()] == [800] * 3
    assert phrases._spellings(texts, 2, counts).count() == 3


def test_without_texts_there_are_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string"), Workspace(spark, "t")).count() == 0


def test_phrases_of_all_lengths_are_spelled_in_one_pass(spark):
    texts = spark.createDataFrame([([1, 2, 3, 0, 4, 5], 7)], "words array<bigint>, mark bigint")
    words = np.array([1, 2, 3], np.uint64)
    wanted = np.concatenate([run_hashes(words, 2)[:1], run_hashes(words, 3)]).view(np.int64).tolist()
    frequent = spark.createDataFrame([(h, 7) for h in wanted], "hash bigint, mark bigint")
    got = {tuple(r.phrase): r.hash for r in _spellings(texts, 3, frequent).collect()}
    assert got == dict(zip([(1, 2), (1, 2, 3)], wanted))

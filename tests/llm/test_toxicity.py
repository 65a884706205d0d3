"""Restored words against all readings, and held-out accuracy over made-up texts."""

import random
from itertools import product

import numpy as np
import pytest

from churnwise.llm.toxicity import SYMBOLS, Restorer, _symbol, _trigrams, fit_toxicity, with_toxicity
from churnwise.llm.workspace import Workspace

# Invented words: the "toxic" ones are harmless and only marked so here.
PLAIN = ["the", "garden", "letter", "window", "morning", "river", "music", "table", "yellow", "wander", "simple", "pillow", "and", "of"]
TOXIC = ["gromulek", "snaverlot", "tibrosak", "pladiger"]


def _disguised(word, rng):
    kind = rng.randrange(3)
    if kind == 0:
        return "".join({"o": "0", "e": "3", "a": "@", "i": "1", "t": "7"}.get(c, c) for c in word)
    if kind == 1:
        return rng.choice(" .-").join(word)
    at = rng.randrange(1, len(word) - 1)
    return word[:at] + word[at] * rng.randrange(3, 6) + word[at + 1:]


def _restorer():
    rng = random.Random(1)
    text = " ".join(rng.choice(PLAIN + TOXIC) for _ in range(5000))
    return Restorer(np.bincount(_trigrams(text), minlength=SYMBOLS ** 3))


def test_restored_words_are_the_cheapest_of_all_readings():
    restorer, rng = _restorer(), random.Random(2)

    def cheapest(text, spaced):
        found = []
        for reading in product(*(restorer._options(text, i, spaced) for i in range(len(text)))):
            symbols = [0, 0, *(_symbol(letter) for letter, _ in reading if letter), 0]
            found.append(sum(price for _, price in reading) + sum(restorer.costs[t] for t in zip(symbols, symbols[1:], symbols[2:])))
        return min(found)

    for n in range(200):
        text = "".join(rng.choices("tables10!-", k=rng.randrange(1, 8))).replace("l", "lll"[: rng.randrange(1, 4)])
        spaced, best = bool(n % 2), restorer.decode(text, bool(n % 2))
        options = [restorer._options(text, i, spaced) for i in range(len(text))]
        reached = [sum(p for _, p in r) + sum(restorer.costs[t] for t in zip(s, s[1:], s[2:]))
                   for r in product(*options) if "".join(x for x, _ in r) == best
                   for s in [[0, 0, *(_symbol(x) for x, _ in r if x), 0]]]
        assert min(reached) == pytest.approx(cheapest(text, spaced), abs=1e-4)


def test_disguises_are_undone():
    restorer, rng = _restorer(), random.Random(3)
    hidden = [(word, _disguised(word, rng)) for word in TOXIC * 25]
    assert np.mean([restorer.restore(f"The {text} window.") == f"the {word} window" for word, text in hidden]) > 0.95
    assert restorer.restore("Yellow letter, (1999-12-31) 42 a b") == "yellow letter 1999-12-31 42 a b"
    assert restorer.restore(None) == restorer.restore(" \n") == ""
    assert len(restorer.restore("." * 5000 + "x y " * 5000 + "l0" * 20000)) > 0  # long odd texts take linear time


def test_held_out_texts_are_told_apart(spark):
    rng, rows, labels = random.Random(4), [], []
    for i in range(600):
        words, toxic = rng.choices(PLAIN, k=rng.randrange(5, 60)), int(i % 5 == 0)
        if toxic:
            for _ in range(rng.randrange(1, 4)):
                word = rng.choice(TOXIC)
                words.insert(rng.randrange(len(words)), _disguised(word, rng) if i >= 400 else word)
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (None, "gromulek", 0.0), (1002, "window " * 50000, 0.0), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double").repartition(5)
    known = spark.createDataFrame(labels[:400] + [(1000, None), (None, 1)], "doc_id bigint, toxic int")
    scored = with_toxicity(docs, fit_toxicity(docs, known, Workspace(spark, "t")), "score").collect()
    score = {r.doc_id: r.score for r in scored}
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(score[i] >= 0.3) == toxic for i, toxic in labels[400:]]) > 0.97
    assert max(score[1000], score[1001], score[1002]) < 0.3 <= score[None]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)], [(1, 0), (2, 1)]])
def test_few_labels_give_a_constant_score(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), Workspace(spark, "t"))
    assert len({r.s for r in with_toxicity(docs, model, "s").collect()}) == 1
    assert with_toxicity(docs.limit(0), model, "s").count() == 0

"""Repeated strings, fingerprints and quality rules against brute force, over made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from churnwise.llm.fingerprints import PrefixHashes, compare_with_edits, likeness, sketch
from churnwise.llm.quality import fit_quality_rules, with_quality
from churnwise.llm.suffix_dedup import remove_repeated_strings
from churnwise.llm.workspace import Workspace


def _docs(spark, rows):
    return spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id bigint, text string, score double").repartition(5)


def _remove(rows, length):
    texts = sorted(((2**63 if key is None else key), (t or "").encode()) for key, t in rows)
    first, out = {}, []
    for n, (key, data) in enumerate(texts):
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i:i + length], (n, i)) != (n, i):
                gone[i:i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((None if key == 2**63 else key, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [3, 10, 100])
def test_removed_bytes_are_those_of_all_strings(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choices("ab é", k=rng.randrange(1, 3 * length))) for _ in range(10)]
    rows = [(i, "".join(rng.choice(passages) + rng.choice("xyz") for _ in range(rng.randrange(1, 6)))) for i in range(-9, 40)]
    rows += [(100, rows[3][1]), (101, ""), (102, None), (103, "ab" * 900), (104, "ba" * 700), (105, "z" * 999), (None, rows[4][1])]
    rows += [(200 + n, f"{n} " + f"w{n}er. " * (length // 6 + n) + "end") for n in range(1, 12)]  # short periods, few turns
    got = remove_repeated_strings(_docs(spark, rows), Workspace(spark, "t"), length).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(
        (str(r[0]), *r[1:]) for r in _remove(rows, length))
    assert remove_repeated_strings(_docs(spark, rows).limit(0), Workspace(spark, "t")).count() == 0


def test_prefix_hashes_answer_spans_and_extensions():
    rng = random.Random(8)
    for n in (0, 1, 50, 70000):
        text = "".join(rng.choices("aé🙂", k=n))
        hashes = PrefixHashes(text)
        for _ in range(40 if n else 0):
            i, j, k = rng.randrange(n), rng.randrange(n), rng.randrange(1, 5)
            if max(i, j) + k <= n:
                assert (hashes.span(i, i + k) == hashes.span(j, j + k)) == (text[i:i + k] == text[j:j + k])
                own = hashes.spans(k)
                assert (own[i] == own[j]) == (text[i:i + k] == text[j:j + k])
            longest = next((m for m in range(n - max(i, j)) if text[i + m] != text[j + m]), n - max(i, j))
            assert hashes.common_extension(hashes, i, j) == longest


def test_likeness_follows_the_shared_part():
    rng = random.Random(9)
    for share in (0.0, 0.25, 0.5, 0.75, 1.0):
        found = []
        for _ in range(20):
            a, b = ("".join(rng.choices("abcdefghij", k=4000)) for _ in range(2))
            cut = int(share * 4000)
            found.append(likeness(sketch(PrefixHashes(a)), sketch(PrefixHashes(a[:cut] + b[cut:]))))
        assert abs(np.mean(found) - share) < 0.06


def test_each_text_meets_its_successor(spark):
    rng = random.Random(10)
    rows = [(i * 7 - 30, "".join(rng.choices("abc é🙂", k=rng.choice([0, 1, 9, 300])))) for i in range(60)]
    rows += [(1000, None), (1001, "x" * 200000)]
    got = {r.doc_id: r for r in compare_with_edits(_docs(spark, rows), Workspace(spark, "t")).collect()}
    assert len(got) == len(rows)
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after, r = text or "", after or "", got[key]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.common_start == next((i for i, (a, b) in enumerate(zip(text, edited)) if a != b), min(len(text), len(edited)))
        assert (r.fingerprint == r.edited_fingerprint) or r.near_edited < 1 or text != edited
    one = compare_with_edits(_docs(spark, [(None, "only text here, and long")]), Workspace(spark, "t")).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    assert compare_with_edits(_docs(spark, rows).limit(0), Workspace(spark, "t")).count() == 0


def test_quality_rules_tell_held_out_texts_apart(spark, data_root):
    folder = data_root / "sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rules = fit_quality_rules(docs, labels.where("doc_id % 4 != 0"), Workspace(spark, "t"))
    assert 0 < len(rules.rules) < 100
    scored = with_quality(docs, rules, "lang").join(labels.where("doc_id % 4 = 0"), "doc_id")
    right, n = scored.selectExpr("sum(int((lang >= 0.3) = (quality = 1)))", "count(*)").first()
    assert right >= 0.95 * n


def test_quality_of_odd_rows(spark):
    rows = _docs(spark, [(1, None), (1, ""), (None, "a"), (2, "!" * 9000), (3, "\n\n")])
    for labels in ([], [(1, 1), (2, 1)], [(2, 0), (None, 1), (3, None), (1, 1)]):
        rules = fit_quality_rules(rows, spark.createDataFrame(labels, "doc_id int, quality int"), Workspace(spark, "t"))
        got = with_quality(rows, rules, "score").collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert with_quality(rows.limit(0), rules, "score").count() == 0

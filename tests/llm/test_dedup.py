"""Near-duplicate groups and repeated passages against brute force over made-up texts."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from corpus_pipeline import keep_one_of_near_duplicates
from churnwise.llm import simhash
from churnwise.llm.components import connected_components
from churnwise.llm.simhash import near_duplicate_groups, plan_parts
from churnwise.llm.substring_dedup import remove_repeated_passages
from churnwise.llm.workspace import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, fingerprint string").repartition(5)


def _groups(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(20, 60)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    rows = spark.createDataFrame(links + [(None, 4)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(rows, Workspace(spark, "t")).collect()}
    wanted = _groups(links, {x for link in links for x in link})
    assert got == {k: v for k, v in wanted.items() if k != 5}


def _print(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [4096, 8])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=4)) for _ in range(400)]
    rows = [(1000, None), (7, ""), (8, " \n"), (9, "A b"), (10, "a B"), (None, "a b"), (None, "none like it here"), (11, "x " * 9000)]
    for g in range(12):
        base = rng.choices(words, k=300)
        for i in range(rng.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(i % 5):
                copy[rng.randrange(300)] = rng.choice(words).upper()
            rows.append((2000 - g * 40 - i, " ".join(copy)))
    got = near_duplicate_groups(_docs(spark, rows), Workspace(spark, "t")).collect()
    prints = {t: _print(t) for _, t in rows}
    nodes = sorted(set(prints.values()))
    links = [(a, b) for i, a in enumerate(nodes) for b in nodes[:i] if (a ^ b).bit_count() <= 3]
    assert len(links) > 20
    group, first = _groups(links, nodes), defaultdict(lambda: 10**9)
    for key, text in rows:
        if key is not None:
            first[group[prints[text]]] = min(first[group[prints[text]]], key)
    wanted = [(key, f"{prints[t]:016x}", first.get(group[prints[t]])) for key, t in rows]
    assert sorted(map(str, got)) == sorted(f"Row(doc_id={a}, fingerprint='{b}', component_id={c})" for a, b, c in wanted)
    assert near_duplicate_groups(_docs(spark, rows[:1]).limit(0), Workspace(spark, "t")).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b, c, d, e, f = (" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(200)) for _ in range(6))
    groups = [[(None, a)], [(None, b), (None, b), (None, b.upper())], [(7, c), (None, c), (9, c)],
              [(8, d), (8, d), (8, d.upper()), (10, d)], [(8, e)], [(3, f), (2, f.upper())], [(None, None), (None, "")]]
    rows = [row for group in groups for row in group]
    for some in (rows, [r for r in rows if r != (8, d)], groups[1], []):
        docs = _docs(spark, some)
        kept = keep_one_of_near_duplicates(spark, docs, "")
        assert kept.columns == docs.columns
        got = [(r.doc_id, r.text) for r in kept.collect()]
        present = [g for g in ([r for r in group if r in some] for group in groups) if g]
        assert len(got) == len(present)
        for group in present:
            ids = [key for key, _ in group if key is not None]
            assert [key for key, text in got if (key, text) in group] == [min(ids, default=None)]


@pytest.mark.parametrize("total", [10, 10**6, 10**10])
def test_parts_always_find_pairs_within_the_distance(total):
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for distance in (0, 1, 3, 5):
        parts = plan_parts(sample, total, distance)
        assert sum(t + 1 for _, t in parts) == distance + 1
        assert len({b for part, _ in parts for b in part}) == sum(len(part) for part, _ in parts)


def _remove(rows, window):
    texts = [(key if key is not None else 2**63, WORD.findall(t or "")) for key, t in rows]
    first = {}
    for key, words in texts:
        for i in range(len(words) - window + 1):
            w = tuple(words[i:i + window])
            first[w] = min(first.get(w, key), key)
    for (doc, _), (key, words) in zip(rows, texts):
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < key:
                gone.update(range(i, i + window))
        yield doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("window", [1, 4, 12, 50])
def test_removed_words_are_those_of_all_windows(spark, window):
    rng = random.Random(window)
    passages = [rng.choices("a b c dé e\x1cf".split(" "), k=rng.randrange(1, 3 * window)) for _ in range(12)]
    rows = [(i, " ".join(w for _ in range(rng.randrange(1, 6)) for w in rng.choice(passages) + rng.choices("xyzuvw", k=2)))
            for i in range(-20, 60)]
    rows += [(100, rows[3][1]), (101, rows[3][1].replace(" ", "\n")), (101, rows[3][1]), (None, rows[5][1]), (None, None),
             (102, ""), (103, None), (104, "é " * 3000), (105, "é " * 2000), (104, "é " * 3000)]
    rows += [(key, " ".join(f"s{i}" for i in range(n))) for n in (30, 49, 50) for key in (200 + n, 300 + n)]  # copies around a window's size
    got = remove_repeated_passages(_docs(spark, rows), Workspace(spark, "t"), window).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _remove(rows, window)))
    assert remove_repeated_passages(_docs(spark, rows).limit(0), Workspace(spark, "t")).count() == 0

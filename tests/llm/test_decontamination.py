"""Leaked benchmark items against brute-force edit distances, over made-up texts."""

import random

import numpy as np

from churnwise.llm import decontamination
from churnwise.llm.decontamination import LeakFinder, closest_passage, drop_leaking, find_leaks


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, item, edits, words):
    item = list(item)
    for _ in range(edits):
        at = rng.randrange(len(item))
        kind = rng.randrange(3)
        if kind == 0:
            item[at] = rng.choice(words)
        elif kind == 1:
            item.insert(at, rng.choice(words))
        else:
            del item[at]
    return item


def test_closest_passage_is_the_best_of_all():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (7, 12))
        edits, start, end = closest_passage(np.array(item), np.array(text))
        best = min(_distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
        assert edits == best == _distance(item, text[start:end])


def test_recall_at_the_largest_allowed_distance():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(5, 60)))) for i in range(150)]
    finder, found = LeakFinder(items), 0
    for i, text in items:
        item = text.split()
        passage = _edited(rng, item, len(item) // 5, words)
        page = rng.choices(words, k=200) + passage + rng.choices(words, k=200)
        leaks = finder.find(", ".join(page).upper() + "!")
        found += any(key == i for key, *_ in leaks)
        assert all(_distance(items[k][1].split(), page[s:s + n]) == e for k, s, n, e in leaks)
    assert found >= 0.97 * len(items)
    assert finder.find(" ".join(rng.choices(words, k=20000))) == []


def test_neighbouring_leaks_are_all_found():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    item = rng.sample(words, 20)
    near = [*item[:7], "other", *item[8:]]
    finder = LeakFinder([(1, " ".join(item))])
    for order in ([near, item], [item, near], [near, item, near], [near, near, item, item]):
        found = [(start, edits) for _, start, _, edits in finder.find(" ".join(["so", *(w for part in order for w in part), "end"]))]
        assert found == [(1 + 20 * k, int(part is near)) for k, part in enumerate(order)]


def test_short_items_and_scripts_without_spaces():
    items = [(1, "Yes"), (2, "two words"), (3, "only three words"), (4, "What is 2+2?"), (5, "今天天气很好，我们去公园散步吧。"),
             (6, "東京タワー"), (7, "วันนี้อากาศดีมาก"), (8, "?!")]
    finder = LeakFinder(items)
    for key, text in items[:-1]:
        assert key in {leak[0] for leak in finder.find(f"Before it: {text} And after.")}
    assert {leak[0] for leak in finder.find("他说今天天气真好我们去公园散步吧然后走了")} == {5}  # one character differs
    assert finder.find("two other words, three words only. What is 2+3? 東京の塔 ?!") == []


def test_odd_rows_and_filtering(spark):
    item = "one two three four five six seven eight nine ten"
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short"), (1, item), (None, "no id " * 4)], "item_id int, text string")
    rows = [(1, None), (1, ""), (2, f"so {item}. And {item.upper()}"), (None, item), (3, "too short"), (4, "one two three " * 2000)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id bigint, text string, leaks string")
    got = {(r.doc_id, r.item_id, r.start, r.edits) for r in find_leaks(docs, bench).collect()}
    assert got == {(2, 1, 1, 0), (2, 1, 12, 0), (None, 1, 0, 0), (3, 4, 0, 0)}
    kept = drop_leaking(docs, bench)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(
        str(r) for r in docs.collect() if not (r.text or "").startswith(("so", "one two three four", "too short")))
    assert find_leaks(docs.limit(0), bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


def test_blocks_of_items_are_searched_one_after_the_other(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(10))) for i in range(5)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame([(i, f"so {text} and {items[0][1]}") for i, text in items]
                                 + [(9, None), (10, "none")], "doc_id bigint, text string")
    whole = sorted(find_leaks(docs, bench).collect())
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    found = find_leaks(docs, bench)
    assert sorted(found.collect()) == whole and len(whole) == 10
    assert found._jdf.queryExecution().analyzed().toString().count("find(text") == 1  # one block at a time
    assert drop_leaking(docs, bench).count() == 2

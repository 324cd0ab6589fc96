"""Benchmark passages against a comparison of every window with every place of every document."""

import random
import re

import pytest

from perkspark.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_leaks(docs, items, width):
    windows = {}
    for item, text in items:
        w = WORD.findall((text or "").translate(LOWER))
        for i in range(max(len(w) - width, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + width]), set()).add(item)
    out = []
    for doc, text in docs:
        w = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if held := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= held
        out.append((doc, len(w), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("width,words", [(10, 12), (10, 300), (4, 5), (64, 3)])
def test_equals_a_comparison_of_every_place(spark, width, words):
    rnd = random.Random(width * words)
    text = lambda most: [f"w{rnd.randrange(words)}" for _ in range(rnd.randrange(most))]
    items = [(i, text(200 if i < 3 else 25)) for i in range(12)] + [(None, text(30)), (50, ["Only", "two"]), (51, ["w1"] * 12), (52, [])]
    docs = []
    for i in range(60):
        w = text(80)
        for _ in range(rnd.randrange(3)):
            source = rnd.choice(items)[1]
            a = rnd.randrange(len(source) + 1)
            w[len(w) // 2:len(w) // 2] = source[a:a + rnd.choice([3, width - 1, width, width + 5])]
        docs.append((i, ", ".join(w)))
    docs += [docs[0], (None, docs[1][1]), (70, None), (71, ""), (72, "so ONLY two"), (73, "w1 " * 30)]
    items = [(i, " ".join(w)) for i, w in items] + [(60, " ".join(items[0][1]))]
    found = D.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string"), width).collect()
    assert sorted((tuple(r[:5]) for r in found), key=str) == plain_leaks(docs, items, width)
    assert all(set(r["item_ids"]) <= set(r["near_item_ids"] or ()) for r in found)


def test_changed_passages_are_near(spark):
    rnd = random.Random(1)
    some = lambda n: [f"{rnd.choice('abcdef')}{rnd.randrange(3000)}" for _ in range(n)]
    passage = some(30)
    changed, added, missing = passage[:], passage[:], passage[:]
    for i in (27, 18, 9, 0):
        changed[i] = "other"
        added.insert(i, "more")
        del missing[i]
    docs = [(i, " ".join(some(50) + w + some(50))) for i, w in enumerate((changed, added, missing, some(30), passage))]
    found = D.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame([("p", " ".join(passage))], "item_id string, text string"))
    assert {r["doc_id"]: (r["contaminated"], r["near_item_ids"]) for r in found.collect()} == {
        0: (False, ["p"]), 1: (False, ["p"]), 2: (False, ["p"]), 3: (False, None), 4: (True, ["p"])}

"""The best matches against a score of every document with every item."""

import math
import os
import random
import re
from collections import Counter

import pytest

from perkspark.llm import lexical_search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_matches(docs, items, k=10):
    found = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    n_docs, n_words = sum(bool(w) for _, w in found), sum(len(w) for _, w in found)
    having = Counter(t for _, w in found for t in set(w))
    counted = [(i, len(w), Counter(w)) for i, w in found]
    out = set()
    for item, text in items:
        scores = []
        wanted = Counter(TERM.findall((text or "").translate(LOWER)))
        for doc, n, held in counted:
            m = 100 - 75 + 75 * n * n_docs // max(n_words, 1)
            score = sum(q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10 ** 9 * held[t] // (1000 * held[t] + 8 * m))
                        for t, q in wanted.items() if t in held)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out |= {(item, r + 1, None if none else doc, -s) for r, (s, none, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("first,block,texts", [(S.FIRST_LOOK, S.BLOCK, S.TEXTS), (1, 2, 7)])
def test_equals_a_score_of_every_pair(spark, monkeypatch, first, block, texts):
    monkeypatch.setattr(S, "FIRST_LOOK", first)
    monkeypatch.setattr(S, "TEXTS", texts)
    monkeypatch.setattr(S, "BLOCK", block)
    rnd = random.Random(8)
    words = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(400)] + ["É", "Été", "ONE-two"]
    text = lambda most: " ".join(rnd.choice(words) for _ in range(rnd.randrange(most)))
    docs = [(i, text(60)) for i in range(300)] + [(7, "w1 w2 w2"), (7, "w1 w2 w2"), (None, "w2 w2 w1"), (8, None), (9, " -- ")]
    items = [(f"i{i}", text(20)) for i in range(25)] + [("none", None), ("dots", "..."), ("again", "w2 w2 É"), ("again", "w2 w2 É")]
    got = S.best_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain_matches(docs, items)))


def test_small_tables_equal_a_score_of_every_pair(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{d}/{name}.parquet").collect()]
    got = list(map(tuple, S.benchmark_matches(spark, d).collect()))
    want = plain_matches(rows("documents", "doc_id"), rows("benchmark", "item_id"))
    assert len(got) == len(want) and set(got) == want


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert S.best_matches(docs.limit(0), items).isEmpty()
    assert S.best_matches(docs, items.limit(0)).isEmpty()
    assert set(map(tuple, S.best_matches(docs, items).collect())) == plain_matches([(1, "a b")], [(1, "a")])

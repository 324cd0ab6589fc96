"""Links between fingerprints against a comparison of all pairs."""

import os
import random

import numpy as np
import pytest
import xxhash

from perkspark.llm import fingerprint_links as L


def smallest_reachable(near: np.ndarray) -> list[int]:
    """For each row the smallest one that it reaches through the links of a matrix."""
    out = [-1] * len(near)
    for start in range(len(near)):
        todo = [start]
        while todo:
            i = todo.pop()
            if out[i] < 0:
                out[i] = start
                todo += np.flatnonzero(near[i]).tolist()
    return out


def plain_fingerprint(text, n):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    n = min(n, len(words))
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two three", "É a B c\td a b c d É", "a b c d " * 30])
def test_fingerprint_counts_bits_of_all_shingles(text):
    assert L.fingerprint(text, 4) % 2 ** 64 == plain_fingerprint(text, 4)


@pytest.mark.parametrize("largest", [L.LARGEST, 40, 3])
def test_links_equal_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(L, "LARGEST", largest)
    rnd = random.Random(3)
    seeds = [rnd.getrandbits(64) for _ in range(40)] + [0, 2 ** 64 - 1]
    found = set(seeds)
    for s in seeds:
        for flips in (1, 3, 4, 4, 5, 5, 6):
            found.add(s ^ sum(1 << i for i in rnd.sample(range(64), flips)))
    found |= {seeds[0] ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)}
    f = np.array(sorted(found, key=lambda x: np.uint64(x).astype(np.int64)), np.uint64)
    near = np.bitwise_count(f[:, None] ^ f) <= 4
    want = {int(a): int(f[low].astype(np.int64)) for a, low in zip(f.astype(np.int64), smallest_reachable(near)) if near[f.astype(np.int64) == a].sum() > 1}
    df = spark.createDataFrame([(int(x),) for x in f.astype(np.int64)], "fingerprint long")
    got = {r["node"]: r["component"] for r in L.linked_fingerprints(df, 4).collect()}
    assert got == want


def test_documents_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, "x"), (3, long + " end", "x"), (9, None, "x"), (None, "", "x"), (7, " \n", "x"), (1, "other words here today", "x"),
            (5, long, "x"), (None, "quite another text without id", "x")]
    got = L.link_documents(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), words=4)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got.collect()) == [
        (0, 0), (0, 7), (1, 1), (3, 3), (5, 3), (5, 3), (7, 7), (9, 7)]
    assert got.where("doc_id = 9").first()["fingerprint"] == "0" * 16
    assert L.link_documents(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_small_tables_equal_all_pairs(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet").orderBy("doc_id").collect()
    f = np.array([plain_fingerprint(r["text"], 4) for r in docs], np.uint64)
    ids = [r["doc_id"] for r in docs]
    want = {i: (f"{int(x):016x}", ids[low]) for i, x, low in zip(ids, f, smallest_reachable(np.bitwise_count(f[:, None] ^ f) <= 4))}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in L.close_documents(spark, d).collect()}
    assert got == want


def test_an_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        L.linked_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 3)

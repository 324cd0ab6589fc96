"""Link documents whose SimHash fingerprints differ in a few bits, by meeting in the middle.

Two fingerprints that differ in at most 2r bits have a common variant: one that is within r bits of both.
So every fingerprint gives all its variants within r bits, and those that share a variant are linked.

A 64-bit fingerprint has 2,081 variants within two bits. They never travel one by one: all variants that begin with the
same bits go to the same group, so the fingerprint itself is sent there once, with the number of bits that may still
change. The group's task writes the variants out and sorts them. Groups that hold too many fingerprints are split by
the next bits, until they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import NO_ID, saved, table, with_whole_ids
from perkspark.llm.components import components

BITS = 64
#: Fingerprints that a group should hold, and those at which it is split; a task has 2,081 numbers in memory for each.
GROUP, LARGEST = 2_000, 4_000
#: Shingles whose bits are counted at once.
SLICE = 1 << 16
SEED = 42


def fingerprint(text: str | None, n: int) -> int:
    """The text's SimHash: a bit is set if it is set in over half the hashes of its ``n``-word shingles.

    Repeated shingles count again. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    # Lower-casing and splitting bytes touches ASCII characters only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    spans = zip(starts, ends[n - 1:])
    count = len(words) - n + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in spans), np.uint64, count)
    ones = sum(np.unpackbits(hashes[i:i + SLICE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, count, SLICE))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]})
    return run


def changes(bits: int, most: int) -> dict[int, int]:
    """Every way to flip up to ``most`` of the ``bits`` lowest bits, with the number of flips."""
    return {sum(1 << i for i in chosen): n for n in range(min(bits, most) + 1) for chosen in combinations(range(bits), n)}


def _split(groups: DataFrame, depth: int, width: int, most: int) -> DataFrame:
    """Send each fingerprint to the groups of all its variants' next ``width`` bits; ``left`` bits may still change."""
    options = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("used")) for m, n in changes(width, most).items()])
    own = F.shiftrightunsigned("fingerprint", BITS - depth - width).bitwiseAND((1 << width) - 1)
    return (groups.withColumn("change", F.explode(F.filter(options, lambda o: o["used"] <= F.col("left"))))
            .select("fingerprint", (F.shiftleft("prefix", width) + own.bitwiseXOR(F.col("change.mask"))).alias("prefix"),
                    (F.col("left") - F.col("change.used")).alias("left"), F.lit(depth + width).alias("depth")))


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links (a, b) reach."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if np.array_equal(low, before):
            return low


def meet(fingerprints: np.ndarray, left: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) between the positions of fingerprints that share a variant of their ``bits`` lowest bits."""
    low = fingerprints & np.uint64((1 << bits) - 1)
    masks = {r: np.array(list(changes(bits, int(r))), np.uint64) for r in np.unique(left)}
    rows = {r: np.flatnonzero(left == r) for r in masks}
    variants = {r: low[rows[r], None] ^ masks[r] for r in masks}
    every = np.sort(np.concatenate([v.ravel() for v in variants.values()]))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    if not len(shared):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # A small table of the shared variants' last bits rules most others out.
    ends = np.zeros(1 << 20, bool)
    ends[shared & np.uint64(len(ends) - 1)] = True
    found = []
    for r, v in variants.items():
        row, column = np.nonzero(ends[v & np.uint64(len(ends) - 1)])
        v = v[row, column]
        place = np.minimum(np.searchsorted(shared, v), len(shared) - 1)
        real = shared[place] == v
        found.append((place[real], rows[r][row[real]]))
    place, owner = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    first = np.searchsorted(place, place)
    return owner, owner[first]


def _link(distance: int):
    """Per group: links that connect whatever the group's shared variants connect, one for each fingerprint at most."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        f = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        a, b = meet(f, group["left"].to_numpy(), BITS - int(group["depth"].iloc[0]))
        near = np.bitwise_count(f[a] ^ f[b]) <= distance
        low = _forest(a[near], b[near], len(f))
        linked = np.flatnonzero(f != f[low])
        return pd.DataFrame({"a": f[linked].view(np.int64), "b": f[low[linked]].view(np.int64)})
    return run


def linked_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """(node, component) for the fingerprints with another one at most ``distance`` bits away."""
    if distance % 2:
        raise ValueError("the distance must be even, so that variants meet in the middle")
    most = distance // 2
    depth = min(BITS, max(1, (distinct.count() // GROUP).bit_length()))
    start = distinct.select("fingerprint", F.lit(0).cast("long").alias("prefix"), F.lit(most).alias("left"), F.lit(0).alias("depth"))
    groups, links = _split(start, 0, depth, most), None
    while True:
        groups = saved(groups, "fingerprint-groups")
        large = saved(groups.groupBy("prefix").agg(F.count_if(F.col("left") == most).alias("n")).where(F.col("n") > LARGEST)
                      .select("prefix"), "large-groups")
        some = groups.join(large, "prefix", "left_anti") if depth < BITS else groups
        here = some.groupBy("prefix").applyInPandas(_link(distance), "a long, b long")
        links = here if links is None else links.union(here)
        if depth == BITS or large.isEmpty():
            return components(saved(links, "fingerprint-links"))
        width = min(6, BITS - depth)
        groups = _split(groups.join(large, "prefix", "left_semi"), depth, width, most)
        depth += width


def link_documents(docs: DataFrame, words: int = 5, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents link when their fingerprints differ in at most ``distance`` bits, an even number. The component is the
    smallest doc_id that links reach, and null only if no linked row has an id. Texts without words, null ones included,
    have fingerprint 0 and link like any other. Repeated rows each get their row; further columns are left out.
    """
    found = saved(with_whole_ids(docs).mapInPandas(_fingerprints(words), "doc_id long, fingerprint long")
                  .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))), "fingerprints")
    distinct = saved(found.groupBy("fingerprint").agg(F.min("doc_id").alias("lead")), "distinct-fingerprints")
    links = linked_fingerprints(distinct.select("fingerprint"), distance)
    groups = saved(distinct.join(links, distinct["fingerprint"] == links["node"], "left")
                   .select("fingerprint", "lead", F.coalesce("component", "fingerprint").alias("part")), "fingerprint-components")
    leads = groups.groupBy("part").agg(F.min("lead").alias("component_id"))
    named = groups.select("fingerprint", "part").join(leads, "part").select("fingerprint", "component_id")
    digits: Column = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def close_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have fingerprints of four-word shingles that differ in at most four bits, directly or through others."""
    return link_documents(table(spark, data_dir, "documents"), words=4, distance=4)

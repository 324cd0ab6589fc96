"""Remove every byte that lies in a passage which occurs more than once in the corpus.

Each 200-byte window picks an anchor: of the 100-byte strings in it, the one with the smallest
hash. Equal windows pick equal anchors, so only anchors that occur twice matter, one for
about every fifty bytes. Neighbouring windows with the same anchor form a context. Equal
contexts settle all their windows at once. Only where one anchor has different contexts, at
the ends of repeated passages, are single windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import NO_ID, saved, table

WINDOW, GRAM = 200, 100
#: Bytes handled at a time; longer texts go in slices that overlap by a window.
SLICE = 1 << 17
BASE = 0x5851F42D4C957F2D
KEY = ["_id", "_hash"]
BROADCAST_ROWS = 2_000_000

_codes = np.random.default_rng(7).integers(1, 2 ** 63, 256, np.uint64)
_powers = np.cumprod(np.full(SLICE + WINDOW + 1, BASE, np.uint64)) * np.uint64(pow(BASE, -1, 2 ** 64))
_inverse = np.cumprod(np.full(SLICE + WINDOW + 1, pow(BASE, -1, 2 ** 64), np.uint64)) * np.uint64(BASE)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of all strings in a slice of at most ``SLICE`` + ``WINDOW`` bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_codes[data] * _powers[:len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _inverse[start])


def slices(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, bytes) so that each window lies in exactly one slice."""
    whole = np.frombuffer(data, np.uint8)
    for at in range(0, len(data) - WINDOW + 1, SLICE):
        yield at, whole[at:at + SLICE + WINDOW - 1]


def contexts(data: bytes) -> tuple[np.ndarray, ...]:
    """The text's contexts: anchor hash, context hash, and first and last window start."""
    out = [np.empty((4, 0), np.int64)]
    for at, part in slices(data):
        hashes, n = Hashes(part), len(part)
        grams = np.arange(n - GRAM + 1)
        # The place in the low bits makes the first of equal hashes the smallest.
        low = (hashes.of(grams, grams + GRAM) >> np.uint64(31) << np.uint64(31)) | grams.astype(np.uint64)
        reach, span = 1, WINDOW - GRAM + 1
        while reach * 2 <= span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        low = np.minimum(low[:len(low) - (span - reach)], low[span - reach:])
        anchor = (low & np.uint64((1 << 31) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        place = anchor[first]
        context = _mixed(hashes.of(first, last + WINDOW) + ((place - first) << 32 | (last - first)).astype(np.uint64))
        out.append(np.stack([hashes.of(place, place + GRAM).view(np.int64), context.view(np.int64), first + at, last + at]))
    return tuple(np.concatenate(out, axis=1))


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _find_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        found = [contexts(_encoded(t)) for t in b["text"]]
        yield pd.DataFrame({"_id": b["_id"], "_hash": b["_hash"], **{
            name: [f[i] for f in found] for i, name in enumerate(["anchor", "context", "first", "last"])}})


def _find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every window of the given contexts."""
    for b in batches:
        for text, *wanted in b.itertuples(index=False):
            limits = np.stack(wanted, axis=1)
            for at, part in slices(_encoded(text)):
                mine = limits[(limits[:, 1] >= at) & (limits[:, 1] < at + SLICE)]
                size = mine[:, 2] - mine[:, 1] + 1
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start = np.repeat(mine[:, 1] - at, size) + step
                yield pd.DataFrame({"window": Hashes(part).of(start, start + WINDOW).view(np.int64), "step": step,
                                    "context": np.repeat(mine[:, 0], size), "times": np.repeat(mine[:, 3], size)})


def _runs(steps: str) -> Column:
    """The first and last of each run of consecutive numbers in a sorted array."""
    starts = F.filter(steps, lambda s, i: (i == 0) | (F.get(F.col(steps), i - 1) < s - 1))
    ends = F.filter(steps, lambda s, i: (i == F.size(steps) - 1) | (F.get(F.col(steps), i + 1) > s + 1))
    return F.arrays_zip(starts.alias("first"), ends.alias("last"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(_id, _hash, ranges): the byte ranges of each text in ``docs`` that repeated windows cover."""
    found = saved(docs.select(*KEY, "text").mapInPandas(_find_contexts, "_id long, _hash long, " + ", ".join(
        f"{c} array<long>" for c in ("anchor", "context", "first", "last"))), "contexts")
    rows = found.select(*KEY, F.explode(F.arrays_zip("anchor", "context", "first", "last")).alias("c")).select(*KEY, "c.*")
    shared = saved(rows.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("context") < F.max("context")).alias("mixed"))
                   .where("n > 1").select("anchor", "mixed"), "shared-anchors")
    rows = saved(rows.join(shared, "anchor").select(*KEY, "context", "first", "last", "mixed"), "shared-contexts")
    settled = rows.where("not mixed").select(*KEY, "first", (F.col("last") + WINDOW).alias("end"))

    # One text stands for all that have a context; its windows count as often as the context occurs.
    wanted = (rows.where("mixed").groupBy("context").agg(F.count("*").alias("times"), F.min(F.struct(*KEY, "first", "last")).alias("at"))
              .groupBy("at._id", "at._hash").agg(F.collect_list(F.struct("context", "at.first", "at.last", "times")).alias("wanted")))
    wanted = saved(wanted, "open-contexts")
    holders = wanted.select(*KEY)
    if holders.count() <= BROADCAST_ROWS:
        holders = F.broadcast(holders)
    texts = docs.select(*KEY, "text").join(holders, KEY, "left_semi").join(wanted, KEY).dropDuplicates(KEY)
    windows = saved(texts.select(
        "text", "wanted.context", "wanted.first", "wanted.last", "wanted.times").mapInPandas(
        _find_windows, "window long, step long, context long, times long"), "windows")
    again = saved(windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window"), "repeated-windows")
    steps = windows.join(again, "window").groupBy("context").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    runs = saved(steps.select("context", _runs("steps").alias("runs")), "repeated-runs")
    single = (rows.where("mixed").join(runs, "context").select(*KEY, F.col("first").alias("at"), F.explode("runs").alias("run"))
              .select(*KEY, (F.col("at") + F.col("run.first")).alias("first"), (F.col("at") + F.col("run.last") + WINDOW).alias("end")))
    return settled.union(single).groupBy(*KEY).agg(F.collect_set(F.struct("first", "end")).alias("ranges"))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for doc, text, first, end in b.itertuples(index=False):
            data, starts, ends = _encoded(text), [], []
            if first is not None:
                order = np.argsort(first)
                first, reach = first[order], np.maximum.accumulate(end[order])
                fresh = np.flatnonzero(first[1:] > reach[:-1]) + 1
                starts, ends = first[[0, *fresh]].tolist(), reach[[*(fresh - 1), -1]].tolist()
            kept = b"".join(data[i:j] for i, j in zip([0, *ends], [*starts, len(data)], strict=True))
            rows.append((doc, len(data), len(data) - len(kept), len(starts), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that stay.

    A byte goes if a 200-byte string that covers it also starts anywhere else, in the same text or
    another. All strings are judged on the input; all copies go. Matches never cross documents.
    Null and empty texts stay empty; repeated rows count as copies of each other.
    """
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.xxhash64("text").alias("_hash"))
    ranges = saved(repeated_ranges(keyed), "repeated-ranges")
    return keyed.join(ranges, KEY, "left").select("doc_id", "text", "ranges.first", "ranges.end").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that occur twice."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Join documents whose word shingles are nearly the same sets, without missing a pair.

The signatures follow PartEnum. Sets in one band of sizes that reach the wanted similarity differ in
at most k shingles. The shingle domain is split by hash into more than k parts, so such sets agree
wholly on several parts; each part's content is a signature, and only sets with a common
one can match. A set also takes part in the next band if a larger partner could lie there. As partners
share many signatures, each set leaves out its most frequent ones, which come from passages that many texts hold.

Groups of many near copies never become all pairs. Shingles that no other candidate has bound the similarity from
above, and so does a sketch of the others, which rules most candidates out at once. In each bucket, the others are
compared with its most typical member, and only members that are still unconnected with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkspark.llm.common import NO_ID, saved, table, tidy
from perkspark.llm.components import components

MEMORY = 150_000
#: Candidates up to this number are broadcast (16 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Signatures keep this many values for the band's number; sizes grow by half from band to band.
BANDS = 64
#: The bit of a signature that marks a part with at most one shingle.
WEAK = BANDS
#: Bits of a set's sketch, a multiple of 64.
CELLS = 256
MIX = np.uint64(0x9E3779B97F4A7C15)


class _Words(dict):
    """Word hashes, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, n: int, words: dict) -> np.ndarray:
    """The sorted, distinct 64-bit hashes of the text's ``n``-word shingles.

    Words are what ASCII white space separates, with A-Z lower-cased. A shorter text is one
    shingle; a text without words has none.
    """
    # Lower-casing and splitting bytes touches ASCII characters only.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    w = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    n = min(n, len(w))
    h = np.full(len(w) - n + 1, n, np.uint64)
    for i in range(n):
        h = _mixed(h + w[i:len(w) - n + 1 + i])
    return np.unique(h)


def bands(limit: int) -> np.ndarray:
    """The largest set size of each band, up to one that holds ``limit``."""
    out = [1]
    while out[-1] < limit:
        out.append(max(out[-1] + 1, out[-1] * 3 // 2))
    return np.array(out)


def signatures(h: np.ndarray, percent: int, tops: np.ndarray) -> tuple[np.ndarray, list[int], list[int]]:
    """The PartEnum signatures of a set of shingles, and how many a partner shares at least.

    The low bits of a signature tell its band and whether its part is weak. The numbers are for the first and,
    if there, the second band: all shared signatures if the partner shows its weak parts too, and the strong ones.
    """
    size, out, least, strong = len(h), [], [], []
    if not size:
        return np.empty(0, np.int64), [], []
    home = int(np.searchsorted(tops, size))
    for band in (home, home + 1):
        if band > home and size * 100 // percent <= tops[home]:
            break
        k = int(2 * tops[band] * (100 - percent) // (100 + percent))
        spare = 1 + k // 6
        parts = k + 1 + spare
        part = ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        held = np.bincount(part, minlength=parts)
        total = np.zeros(parts, np.uint64)
        np.add.at(total, part, _mixed(h))
        # Sets that match agree on spare + 1 parts. Parts with at most one shingle tell little, and
        # are needed only where so many of them could be all the agreement there is.
        weak = held < 2
        mark = (_mixed(total + np.arange(parts, dtype=np.uint64)) & ~np.uint64(2 * BANDS - 1)
                | weak * np.uint64(WEAK) | np.uint64(band))
        needed = weak.sum() > spare
        out.append(mark if needed else mark[~weak])
        # A partner with few weak parts doesn't show them, and so shares strong ones only.
        strong.append(spare + 1 - min(int(weak.sum()), int(spare)))
        least.append(spare + 1 if needed else strong[-1])
    return np.concatenate(out).view(np.int64), least, strong


def sketch(h: np.ndarray) -> np.ndarray:
    """Whether each of ``CELLS`` cells has an odd number of the shingles; sets differ by one shingle at least for each cell that differs."""
    odd = np.bincount((h >> np.uint64(8)) % np.uint64(CELLS), minlength=CELLS) % 2 == 1
    return np.packbits(odd, bitorder="little").view(np.int64)


def _slices(batches: Iterator[pd.DataFrame], rows: int = 1_000) -> Iterator[pd.DataFrame]:
    """The batches in slices, so that a task has the shingles of few texts in memory."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows]


def _sign(words: int, percent: int):
    """Per document: its key, n_shingles, set_id and signatures (those only once for each set in a task's memory)."""
    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen, tops = _Words(), set(), bands(1 << 30)
        for batch in _slices(batches):
            rows = []
            for doc, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
                h = shingles(text, words, known)
                set_id = int(np.bitwise_xor.reduce(_mixed(h * MIX)).view(np.int64)) if len(h) else 0
                marks, least, strong = ([], [], []) if set_id in seen else signatures(h, percent, tops)
                seen.add(set_id)
                rows.append((doc, text_hash, len(h), set_id, marks, least, strong))
            if len(seen) > MEMORY:
                seen.clear()
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_shingles", "set_id", "marks", "least", "strong"])
    return run


def _hash(words: int):
    """Per document: set_id, the shingles' hashes and their sketch."""
    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for batch in _slices(batches):
            hashes = [shingles(t, words, known) for t in batch["text"]]
            yield pd.DataFrame({"set_id": batch["set_id"], "hashes": [h.view(np.int64) for h in hashes], "odd": list(map(sketch, hashes))})
    return run


def _matching(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    common = F.size(F.array_intersect("ha", "hb"))
    return (pairs.select("a", "b").distinct()
            .join(sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("ha")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("hb")), "b")
            .where(100 * common >= percent * (F.size("ha") + F.size("hb") - common)).select("a", "b"))


def _may_match(percent: int) -> Column:
    """Whether two members' sizes, unshared shingles and sketches of the others leave room for the similarity."""
    most = F.least(F.expr("x.size - x.own"), F.expr("y.size - y.own"))
    union = F.greatest(most + F.expr("x.own + y.own"), F.expr("x.size"), F.expr("y.size"))
    apart = sum((F.bit_count(F.col(f"x.odd{i}").bitwiseXOR(F.col(f"y.odd{i}"))) for i in range(CELLS // 64)), F.expr("x.own + y.own"))
    apart = F.greatest(apart, F.abs(F.expr("x.size - y.size")))
    sizes = F.expr("x.size + y.size")
    return (100 * most >= percent * union) & (100 * (sizes - apart) >= percent * (sizes + apart))


def _rarest(marks: str, least: str) -> Column:
    """The signatures of a set by which it meets every partner that shares ``least`` of them; ``marks`` has the rarest first.

    Of the signatures that two partners share, the rarest has ``least - 1`` others behind it in both lists. So the last ones
    can go, which are those of passages that many texts hold. Sets with fewer than ``least`` signatures keep none.
    """
    return F.slice(marks, F.lit(1), F.greatest(F.size(marks) - F.col(least) + 1, F.lit(0)))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id (never null), text_hash and text."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def _linked_sets(signed: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all sets that link with a different set."""
    by_mark = Window.partitionBy("mark")
    shared = saved(signed.select(F.explode("marks").alias("mark"), "set_id").repartition("mark")
                   .withColumns({"low": F.min("set_id").over(by_mark), "high": F.max("set_id").over(by_mark), "often": F.count("*").over(by_mark)})
                   .where("low < high").select("mark", "set_id", "often").distinct(), "shared-signatures")
    held = (shared.groupBy("set_id", F.col("mark").bitwiseAND(BANDS - 1).alias("band"))
            .agg(F.sort_array(F.collect_list(F.struct("often", "mark")))["mark"].alias("all"))
            .withColumn("firm", F.filter("all", lambda m: m.bitwiseAND(WEAK) == 0)))
    least = (signed.where("size(least) > 0")
             .select("set_id", F.element_at("marks", 1).bitwiseAND(BANDS - 1).alias("home"), F.arrays_zip("least", "strong").alias("both"))
             .distinct().select("set_id", "home", F.posexplode("both").alias("next", "both"))
             .select("set_id", (F.col("home") + F.col("next")).alias("band"), "both.*"))
    close = saved(held.join(least, ["set_id", "band"])
                  .select("set_id", F.explode(F.array_union(_rarest("all", "least"), _rarest("firm", "strong"))).alias("mark")), "close-signatures")
    members = saved(signed.where("n_shingles > 0").join(close.select("set_id").distinct(), "set_id", "left_semi")
                    .groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("key")).select("set_id", "key.*"), "candidates")
    n_sets = members.count()
    if n_sets <= BROADCAST_ROWS:
        members = F.broadcast(members)
    texts = _keyed(docs).join(members, ["doc_id", "text_hash"])
    sets = saved(texts.select("set_id", "text").mapInPandas(_hash(words), "set_id long, hashes array<long>, odd array<long>"), "shingle-sets")
    if sets.count() > n_sets:  # rows that repeat both id and text
        sets = saved(sets.dropDuplicates(["set_id"]), "distinct-sets")
    odd = [f"odd{i}" for i in range(CELLS // 64)]
    cell = F.shiftrightunsigned("h", 8) % CELLS
    own_odd = [F.bit_xor(F.when(F.floor(cell / 64) == i, F.expr("shiftleft(1L, cast(shiftrightunsigned(h, 8) % 64 as int))")).otherwise(F.lit(0))).alias(c)
               for i, c in enumerate(odd)]
    own = (sets.select("set_id", F.explode("hashes").alias("h")).groupBy("h")
           .agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
           .groupBy("set_id").agg(F.count("*").cast("int").alias("own"), *own_odd))
    # The sketch is left with the shingles that other candidates have too.
    others_odd = [F.get("odd", F.lit(i)).bitwiseXOR(F.coalesce(c, F.lit(0))).alias(c) for i, c in enumerate(odd)]
    able = (sets.select("set_id", F.size("hashes").alias("size"), "odd").join(own, "set_id", "left")
            .select("set_id", "size", F.coalesce("own", F.lit(0)).alias("own"), *others_odd)
            .where(f"100 * (size - own) >= {percent} * size").distinct())
    buckets = saved(close.join(saved(able, "able"), "set_id").select("mark", F.struct("own", "set_id", "size", *odd).alias("x")), "buckets")
    stars = (buckets.withColumn("y", F.min("x").over(by_mark)).where("x.set_id <> y.set_id").where(_may_match(percent))
             .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")))
    links = saved(_matching(stars, sets, percent), "star-links")
    joined = components(links).withColumnRenamed("node", "set_id")
    placed = saved(buckets.withColumn("set_id", F.col("x.set_id")).join(saved(joined, "star-components"), "set_id", "left")
                   .select("mark", "x", F.coalesce("component", "set_id").alias("part"))
                   .withColumn("main", F.min(F.struct("x", "part")).over(by_mark)["part"])
                   .withColumn("split", F.max(F.col("part") != F.col("main")).over(by_mark))
                   .where("split").select("mark", "x", "part", (F.col("part") != F.col("main")).alias("out")), "split-buckets")
    outside = placed.where("out").select("mark", "x", "part")
    others = placed.select("mark", F.col("x").alias("y"), F.col("part").alias("ypart"), F.col("out").alias("yout"))
    rest = (outside.join(others, (outside["mark"] == others["mark"]) & (F.col("part") != F.col("ypart"))
                         & (~F.col("yout") | (F.col("x.set_id") < F.col("y.set_id"))) & _may_match(percent))
            # Which of the two is outside differs from bucket to bucket.
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")))
    return components(links.union(_matching(rest, sets, percent)))


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, as in ``link_rows``."""
    return link_rows(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def link_rows(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, text_hash and first.

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` hundredths; the component is the smallest doc_id that links reach, and null
    only if no linked row has an id. Texts without words are empty sets and link with nothing, not
    even each other. Repeated rows each get their row.

    ``first`` tells the row that can stand for its component: the one with the smallest doc_id, then
    the smallest text_hash. Rows that repeat both are first together.
    """
    signed = saved(_keyed(docs).mapInPandas(
        _sign(words, percent), "doc_id long, text_hash long, n_shingles long, set_id long, marks array<long>, "
        "least array<long>, strong array<long>"), "signatures")
    links = _linked_sets(signed, docs, words, percent)
    key = F.struct((F.col("doc_id") == NO_ID).alias("no_id"), "doc_id", "text_hash")
    leads = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min(key).alias("lead"))
    groups = saved(leads.join(links, leads["set_id"] == links["node"], "left")
                   .select("set_id", "lead", F.coalesce("component", "set_id").alias("part")), "set-groups")
    named = saved(groups.drop("lead").join(saved(groups.groupBy("part").agg(F.min("lead").alias("lead")), "group-names"), "part")
                  .select("set_id", "lead"), "components")
    real = lambda c, name: F.when(F.col(c) != NO_ID, F.col(c)).alias(name)
    return (signed.select("doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left").withColumn("lead", F.coalesce("lead", key))
            .select(real("doc_id", "doc_id"), "n_shingles", real("lead.doc_id", "component_id"), "text_hash",
                    (F.col("lead") == key).alias("first")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 85 % of their four-word shingles, directly or through others."""
    return link_documents(table(spark, data_dir, "documents"), words=4, percent=85)

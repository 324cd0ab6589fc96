"""The documents that match a set of texts best, by the terms that they share.

A posting list holds the documents of one term. Each list is laid out by the documents' similarity and cut into
blocks; a block stores the highest weight that any of its documents gives to each term. No document can score more than
this summary does, so a block is skipped only where its summary can't reach the best results known so far, and the
results are exact.

A first look at each text's rarest terms gives those results. They also tell which lists matter: a document that has only a
text's other terms can't reach them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkspark.llm.common import NO_ID, saved, table, with_whole_ids

#: Texts that are searched for at once; their terms and weights are in every task's memory.
TEXTS = 1_000
#: Documents in a block.
BLOCK = 32
#: Numbers in the table of documents and terms from which a task builds blocks.
CELLS = 10_000_000
#: Postings of rare terms that each text looks at first.
FIRST_LOOK = 1_000
#: Documents around which the others are grouped: a sample that doesn't grow with the data.
PIVOTS = 64
#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class Texts:
    """Texts as arrays: for each text its distinct terms, by number, and how often it has them."""

    def __init__(self, texts: list[str | None]):
        counted = [(i, Counter(terms_of(t))) for i, t in enumerate(texts)]
        counted = [(i, c) for i, c in counted if c]
        self.number = {t: i for i, t in enumerate(sorted(set().union(*(c for _, c in counted))))}
        self.text = np.array([i for i, _ in counted], np.int64)
        self.start = np.cumsum([0, *(len(c) for _, c in counted)])
        self.term = np.array([self.number[t] for _, c in counted for t in c], np.int64)
        self.times = np.array([n for _, c in counted for n in c.values()], np.int64)
        self.weight = np.zeros(len(self.number), np.int64)

    def scores(self, terms: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        """The score with each text of a document, or the highest one in a block."""
        whole = np.zeros(len(self.weight), np.int64)
        whole[terms] = strengths * self.weight[terms]
        return np.add.reduceat(whole[self.term] * self.times, self.start[:-1])


def _vectors(number: dict[bytes, int]):
    """Per document: its number of terms, and those of the texts with how often it has them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, held = [], []
            for text in batch["text"]:
                found = terms_of(text)
                lengths.append(len(found))
                held.append(Counter(number[t] for t in found if t in number))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": lengths, "terms": [list(h) for h in held],
                                "times": [list(h.values()) for h in held]})
    return run


def _scores(texts: Texts):
    """The scores of documents with the texts named beside them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = [texts.scores(t, s)[a] for t, s, a in zip(batch["terms"], batch["strengths"], batch["asked"], strict=True)]
            if score:
                yield pd.DataFrame({"asked": np.concatenate(batch["asked"].to_list()), "score": np.concatenate(score),
                                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), batch["asked"].map(len))}).query("score > 0")
    return run


def _best(pairs: DataFrame, vectors: DataFrame, texts: Texts, k: int) -> DataFrame:
    """(asked, score, doc_id, rank) of the ``k`` best documents for each text, among ``pairs`` (row, asked)."""
    asked = pairs.groupBy("row").agg(F.collect_set("asked").alias("asked"))
    scored = vectors.join(asked, "row").mapInPandas(_scores(texts), "asked int, score long, doc_id long")
    scored = scored.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    order = Window.partitionBy("asked").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _place(texts: Texts, pivots: np.ndarray):
    """Add ``cell``, the two pivots that a document is most like."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            like = np.array([(s * texts.weight[t]).astype(np.float32) @ pivots[t] for t, s in zip(batch["terms"], batch["strengths"])],
                            np.float32).reshape(len(batch), pivots.shape[1])
            nearest = np.argsort(-like, axis=1, kind="stable")[:, :2]
            yield batch[["row", "terms", "strengths"]].assign(cell=nearest @ [PIVOTS, 1])
    return run


def _blocks(beside: dict[int, np.ndarray], n_terms: int):
    """Cut the posting lists of the terms in ``beside`` into blocks; their summaries hold the terms named there."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = max(BLOCK, CELLS // n_terms)
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                rows, whole = part["row"].to_numpy(), np.zeros((len(part), n_terms), np.int32)
                for i, (t, s) in enumerate(zip(part["terms"], part["strengths"])):
                    whole[i, t] = s
                out = []
                for term in np.flatnonzero(whole.any(axis=0)):
                    if term in beside:
                        docs, held = np.flatnonzero(whole[:, term]), beside[term]
                        cuts = np.arange(0, len(docs), BLOCK)
                        for cut, most in zip(cuts, np.maximum.reduceat(whole[np.ix_(docs, held)], cuts, axis=0)):
                            some = most > 0
                            out.append((term, rows[docs[cut:cut + BLOCK]], held[some], most[some]))
                yield pd.DataFrame(out, columns=["term", "rows", "terms", "strengths"])
    return run


def _open(texts: Texts, needed: np.ndarray, lists: dict[int, np.ndarray]):
    """(row, asked) for the documents of blocks whose summary reaches what a text needs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, asked = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for term, docs, terms, strengths in zip(batch["term"], batch["rows"], batch["terms"], batch["strengths"], strict=True):
                mine = lists[term]
                mine = mine[texts.scores(terms, strengths)[mine] >= needed[mine]]
                rows.append(np.tile(docs, len(mine)))
                asked.append(np.repeat(mine, len(docs)))
            yield pd.DataFrame({"row": np.concatenate(rows), "asked": np.concatenate(asked)}).drop_duplicates()
    return run


def _few_first(value: np.ndarray, least: int) -> int:
    """How many of the first values add up to ``least``, or all."""
    return int(np.searchsorted(np.cumsum(value), least)) + 1


def _search(docs: DataFrame, texts: Texts, k: int) -> DataFrame | None:
    """(asked, score, doc_id, rank) for the texts, or None where there is nothing to find."""
    spark, n_terms = docs.sparkSession, len(texts.number)
    vectors = saved(with_whole_ids(docs).mapInPandas(_vectors(texts.number), "doc_id long, n long, terms array<int>, times array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "term-vectors")
    n_docs, n_words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    length = f"({100 - 75} + (75 * n * {n_docs}L) div {n_words}L)"
    vectors = vectors.where("size(terms) > 0").withColumn("strengths", F.expr(
        f"transform(times, t -> (1000000000L * t) div (1000 * t + 8 * {length}))"))
    postings = vectors.select("row", F.explode(F.arrays_zip("terms", "strengths")).alias("p")).select("row", "p.*")
    found, most = np.zeros(n_terms, np.int64), np.zeros(n_terms, np.int64)
    for term, n, top in postings.groupBy("terms").agg(F.count("*"), F.max("strengths")).collect():
        found[term], most[term] = n, top
    texts.weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in found])

    parts = list(zip(texts.start, texts.start[1:]))
    first = [(int(t), i) for i, (a, b) in enumerate(parts)
             for o in [np.argsort(found[texts.term[a:b]], kind="stable")] for t in texts.term[a:b][o[:_few_first(found[texts.term[a:b]][o], FIRST_LOOK)]]]
    look = F.broadcast(spark.createDataFrame(first, "terms int, asked int"))
    known = _best(postings.select("row", "terms").join(look, "terms"), vectors, texts, k)
    needed = np.ones(len(parts), np.int64)
    for asked, score in known.where(F.col("rank") == k).select("asked", "score").collect():
        needed[asked] = score

    # Lists are left out while all that they could add to a text stays below what it needs, long ones first.
    lists, beside = {}, {}
    for i, (a, b) in enumerate(parts):
        terms = texts.term[a:b]
        adds = most[terms] * texts.weight[terms] * texts.times[a:b]
        order = np.argsort(-found[terms] / np.maximum(adds, 1), kind="stable")
        for t in terms[order[np.cumsum(adds[order]) >= needed[i]]]:
            lists.setdefault(int(t), []).append(i)
            beside.setdefault(int(t), []).append(terms)
    lists = {t: np.array(i) for t, i in lists.items()}
    beside = {t: np.unique(np.concatenate(x)) for t, x in beside.items()}

    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("terms", "strengths").collect()
    pivots = np.zeros((n_terms, max(2, len(sample))), np.float32)
    for i, (terms, strengths) in enumerate(sample):
        pivots[terms, i] = np.array(strengths) * texts.weight[terms]
    pivots /= np.maximum(np.linalg.norm(pivots, axis=0), 1)
    placed = vectors.select("row", "terms", "strengths").mapInPandas(
        _place(texts, pivots), "row long, terms array<int>, strengths array<long>, cell long")
    blocks = saved(placed.repartitionByRange("cell", "row").sortWithinPartitions("cell", "row")
                   .mapInPandas(_blocks(beside, n_terms), "term int, rows array<long>, terms array<int>, strengths array<long>"), "posting-blocks")
    pairs = blocks.mapInPandas(_open(texts, needed, lists), "row long, asked int")
    return _best(pairs, vectors, texts, k)


def best_matches(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest with each item, above 0: item_id, rank from 1, doc_id and score.

    Equal scores are ranked by doc_id, nulls last. Repeated rows of ``docs`` each count as a document; repeated rows of
    ``items`` count once. Texts without terms, null ones included, match nothing. Further columns are left out.

    The items are the stated query set: they pass through the driver, ``TEXTS`` at a time.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long").withColumn(
        "item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
    asked = items.select("item_id", "text").distinct().toLocalIterator()
    while block := list(islice(asked, TEXTS)):
        texts = Texts([r["text"] for r in block])
        found = _search(docs, texts, k) if len(texts.text) else None
        if found is not None:
            ids = spark.createDataFrame([(i, block[t]["item_id"]) for i, t in enumerate(texts.text.tolist())],
                                        items.select(F.lit(0).alias("asked"), "item_id").schema)
            out = out.union(found.join(F.broadcast(ids), "asked").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that each benchmark item matches best."""
    return best_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

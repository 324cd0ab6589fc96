"""Grade how toxic texts are with a cumulative-link ordinal regression.

One set of term weights is shared by all severity thresholds: the chance that a text's grade
exceeds k is the logistic function of its score minus threshold k. The expected severity is
the sum of these chances. Terms are words and word beginnings, so that inflected and
compound forms of an insult count as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import in_slices, saved, table, tidy

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)
#: Bounds of the training sample: labelled documents read, and terms kept.
MAX_LABELLED, MAX_TERMS = 20_000, 2_000
LEAST_DOCS, LEAST_LIFT = 5, 40.0


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def terms_of(words: set[str]) -> set[str]:
    """The words, and their beginnings marked with ``*``."""
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def __post_init__(self):
        object.__setattr__(self, "heads", {t.rstrip("*")[:STEMS[0]] for t in self.weights})

    def exceeds(self, text: str | None) -> np.ndarray:
        """The chances that the grade is over 0, over 1, and so on."""
        known = terms_of({w for w in words_of(text) if w[:STEMS[0]] in self.heads})
        score = sum(map(self.weights.get, self.weights.keys() & known))
        return 1 / (1 + np.exp(np.array(self.thresholds) - score))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, count: np.ndarray, prior: np.ndarray, rounds: int = 1000,
                rate: float = 0.1, shrink: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of a cumulative logit model, by gradient descent.

    ``x`` holds 0 and 1, ``grade`` whole numbers from 0, ``count`` how often each row was
    seen. Weights start from ``prior`` and are drawn back to it. The likelihood of grade g is the
    chance of exceeding g - 1 minus the chance of exceeding g.
    """
    k, share = int(grade.max()), count / count.sum()
    # The first guess puts a threshold midway between the typical scores of the grades beside it.
    typical = [np.median((x @ prior)[grade == g]) if (grade == g).any() else 0.0 for g in range(1, k + 1)]
    middle = [3.0] + [(a + b) / 2 for a, b in zip(typical, typical[1:])]
    # Gaps between thresholds are kept as logarithms, so that they stay positive.
    w, first, gaps = prior.copy(), middle[0], np.log(np.maximum(np.diff(middle), 1.0))
    memory = [np.full_like(w, 1e-8), 1e-8, np.full_like(gaps, 1e-8)]
    for _ in range(rounds):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        over = 1 / (1 + np.exp(np.clip(cuts - (x @ w)[:, None], -30, 30)))
        padded = np.column_stack([np.ones(len(x)), over, np.zeros(len(x))])
        rows = np.arange(len(x))
        p = np.maximum(padded[rows, grade] - padded[rows, grade + 1], 1e-12)
        slope = padded * (1 - padded)
        by_score = (slope[rows, grade] - slope[rows, grade + 1]) / p
        by_cut = np.zeros((len(x), k + 2))
        by_cut[rows, grade] -= slope[rows, grade] / p
        by_cut[rows, grade + 1] += slope[rows, grade + 1] / p
        cut = share @ by_cut[:, 1:-1]
        tail = np.cumsum(cut[::-1])[::-1]
        steps = [(share * by_score) @ x - shrink * (w - prior), tail[0], tail[1:] * np.exp(gaps)]
        memory = [m + s * s for m, s in zip(memory, steps, strict=True)]
        w, first, gaps = (v + rate * s / np.sqrt(m) for v, s, m in zip((w, first, gaps), steps, memory, strict=True))
    return w, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


@tidy
def _term_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in in_slices(batches):
        yield pd.DataFrame({"toxic": b["toxic"], "row": b["row"], "terms": [list(terms_of(words_of(t))) for t in b["text"]]})


def train_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fits the model on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1). Clean texts have grade 0; a toxic text's grade
    rises with the number of terms in it that are typical of toxic texts: 1 for up to two, 2 for up
    to five, else 3. Only the chosen terms of these documents come to the driver. Without both
    kinds of labels, nothing is toxic.
    """
    chosen = saved(labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "labelled-ids")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", F.xxhash64("text").alias("row"))
    rows = saved(texts.mapInPandas(_term_rows, "toxic int, row long, terms array<string>"), "labelled-terms")
    seen = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        return SeverityModel({}, [30.0])
    lift = (F.col("bad") / seen[1]) / ((F.col("good") + 0.5) / seen[0])
    terms = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
             .where((F.col("bad") >= LEAST_DOCS) & (lift >= LEAST_LIFT))
             .orderBy(F.desc(F.col("bad") * F.log(lift)), "term").limit(MAX_TERMS).select("term", F.log(lift).alias("weight")))
    chosen_terms = terms.collect()
    names = [r["term"] for r in chosen_terms]
    place = {t: i for i, t in enumerate(names)}
    if not names:
        return SeverityModel({}, [30.0])
    known = F.array(*[F.lit(t) for t in names])
    kept = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).groupBy("toxic", "terms").count().collect()
    x = np.zeros((len(kept), len(names)), np.float32)
    for i, r in enumerate(kept):
        x[i, [place[t] for t in r["terms"]]] = 1
    toxic = np.array([r["toxic"] for r in kept])
    found = np.array([sum(not t.endswith("*") for t in r["terms"]) for r in kept])
    grade = np.where(toxic == 0, 0, 1 + (found > 2) + (found > 5)).astype(int)
    # A word brings two known beginnings on average.
    prior = np.array([r["weight"] for r in chosen_terms]) / 3
    w, cuts = fit_ordinal(x, grade, np.array([r["count"] for r in kept], float), prior)
    return SeverityModel({t: float(v) for t, v in zip(names, w, strict=True)}, [float(c) for c in cuts])


def grade_texts(docs: DataFrame, model: SeverityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` (a column ``text``, any others) with ``severity``, the expected grade, and ``toxic``.

    A text is toxic if the chance of a grade over 0 exceeds ``limit``. Texts are judged whole; null
    and empty ones score like any text without a known term.
    """
    @F.pandas_udf("severity double, chance double")
    @tidy
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            over = np.array([model.exceeds(t) for t in batch]).reshape(len(batch), -1)
            yield pd.DataFrame({"severity": over.sum(axis=1), "chance": over[:, 0]})

    return (docs.withColumn("_judged", judge("text")).withColumns(
        {"severity": F.col("_judged.severity"), "toxic": F.col("_judged.chance") > limit}).drop("_judged"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected severity, and whether it is toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_severity(docs, table(spark, data_dir, "labels"))
    return grade_texts(docs, model).select("doc_id", "severity", "toxic")

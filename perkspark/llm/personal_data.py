"""Find personal data in texts: strict shapes, and loose ones that a trained model accepts.

Strict patterns find most spans. Looser patterns propose more, such as phone numbers
without a plus sign. Three labelers vote on every proposal: the strict pattern, a gazetteer
of known endings and prefixes, and cue words before the span. Expectation-maximisation over
the counts of all vote combinations estimates how reliable each labeler is; the resulting
probabilities then train a logistic classifier on the look of a span, which decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import table
from perkspark.llm.spans import count_of, free_of, listing, masked, spans

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "[A-Za-z0-9._%+-]"
#: A match starts where a run of its characters starts, or where the last match ended.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]{1,63}){1,4}",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9-])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])",
}
LISTED = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:10|127|172|192|[1-9][0-9]?|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:3[47]|4|5[1-5]|6011|65|2[2-7])",
    "phone": r"^(?:\+[1-9]|\(?[2-9][0-9]{2})",
}
CUES = {
    "email": r"(?i)mail|contact|write|courriel|correo|kontakt",
    "ip": r"(?i)\bip\b|host|server|address|adresse",
    "card": r"(?i)card|visa|credit|carte|tarjeta|karte",
    "phone": r"(?i)tel|phone|call|fax|mobile|appel|anruf|llam",
}
CUE_REACH = 30
SIZES, SHARES = 8, 5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: digits.substr(F.length(digits) - i + 1, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, value(i)).when(value(i) > 4, value(i) * 2 - 9).otherwise(value(i) * 2)
    return F.aggregate(places, F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _card(match: Column) -> Column:
    d = _digits(match)
    return F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False)


def _ip(match: Column) -> Column:
    return F.forall(F.split(match, "[.]"), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))


def known_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, payment cards and international phone numbers."""
    return F.concat(
        spans(text, "email", EMAIL, needs="@"),
        spans(text, "ip", IP, _ip),
        spans(text, "card", CARD, _card),
        spans(text, "phone", PHONE, lambda m: F.length(_digits(m)).between(10, 15), needs="+"))


def _by_kind(kind: Column, patterns: dict[str, str], value: Column) -> Column:
    out = F.lit(False)
    for k, pattern in patterns.items():
        out = out | ((kind == k) & value.rlike(pattern))
    return out


def _looks(text: Column, span: Column, strict: bool) -> Column:
    """What labelers and classifier see of a span."""
    before = text.substr(F.greatest(span["start"] - CUE_REACH, F.lit(0)) + 1, F.least(span["start"], F.lit(CUE_REACH)))
    match = span["match"]
    return F.struct(
        span["kind"].alias("kind"), F.lit(strict).cast("int").alias("strict"),
        _by_kind(span["kind"], LISTED, match).cast("int").alias("listed"),
        _by_kind(span["kind"], CUES, before).cast("int").alias("cue"),
        F.least(F.length(match) / 5, F.lit(SIZES - 1)).cast("int").alias("size"),
        F.floor(F.length(_digits(match)) * (SHARES - 1) / F.length(match)).cast("int").alias("share"))


def loose_spans(text: Column, known: Column) -> Column:
    return free_of(F.concat(*[spans(text, k, p) for k, p in LOOSE.items()]), known)


def vote_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that each vote combination (a row of 0 and 1) marks a true span.

    Two classes, independent labelers: expectation-maximisation over the combinations' counts.
    """
    prior, hit, false = 0.5, np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2)
    for _ in range(rounds):
        yes = prior * np.prod(np.where(votes == 1, hit, 1 - hit), axis=1)
        no = (1 - prior) * np.prod(np.where(votes == 1, false, 1 - false), axis=1)
        true = yes / (yes + no)
        w, v = counts * true, counts * (1 - true)
        prior = (w.sum() + 1) / (counts.sum() + 2)
        # Two invented votes each way keep the estimates off 0 and 1.
        hit = (w @ votes + 1.6) / (w.sum() + 2)
        false = (v @ votes + 0.4) / (v.sum() + 2)
    return true


@dataclass(frozen=True)
class SpanModel:
    """Weights of the classifier, by feature name; missing features weigh nothing."""

    weights: dict[str, float]

    def accepts(self, looks: Column) -> Column:
        score = F.lit(self.weights.get("bias", -1.0))
        for name, w in self.weights.items():
            if name != "bias":
                column, value = name.split("=")
                score = score + F.when(looks[column] == (value if column == "kind" else int(value)), w).otherwise(0.0)
        return score > 0


def _features(row) -> list[str]:
    return ["bias", f"kind={row['kind']}", *[f"{c}={row[c]}" for c in ("listed", "cue", "size", "share")]]


def train_span_model(docs: DataFrame) -> SpanModel:
    """Fits the labelers' reliabilities and the classifier on the proposals of all documents.

    Only counts by vote and look come to the driver, at most a few thousand rows whatever
    the input. Without any proposals, the model accepts nothing.
    """
    text = F.col("text")
    seen = docs.select("text", known_spans(text).alias("known"))
    seen = seen.withColumn("loose", loose_spans(text, F.col("known"))).where("size(known) + size(loose) > 0")
    looks = seen.select(F.explode(F.concat(F.transform("known", lambda s: _looks(text, s, True)),
                                           F.transform("loose", lambda s: _looks(text, s, False)))).alias("look"))
    rows = looks.select("look.*").groupBy("kind", "strict", "listed", "cue", "size", "share").count().collect()
    if not rows:
        return SpanModel({"bias": -1.0})
    counts = np.array([r["count"] for r in rows], float)
    true = np.zeros(len(rows))
    for kind in KINDS:
        at = [i for i, r in enumerate(rows) if r["kind"] == kind]
        if at:
            votes = np.array([[rows[i]["strict"], rows[i]["listed"], rows[i]["cue"]] for i in at])
            true[at] = vote_reliability(votes, counts[at])
    names = sorted({f for r in rows for f in _features(r)})
    x = np.array([[float(n in _features(r)) for n in names] for r in rows])
    share, w = counts / counts.sum(), np.zeros(len(names))
    for _ in range(2000):
        w += 1.0 * (x.T @ (share * (true - 1 / (1 + np.exp(-x @ w)))) - 1e-4 * w)
    return SpanModel({n: float(v) for n, v in zip(names, w, strict=True)})


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` (a column ``text``, any others) with ``known`` and ``added``, two arrays of spans.

    Every text is searched whole; null and empty texts have no spans. Added spans overlap
    no known one.
    """
    text = F.col("text")
    return (docs.withColumn("known", known_spans(text))
            .withColumn("added", loose_spans(text, F.col("known")))
            .withColumn("added", F.filter("added", lambda s: model.accepts(_looks(text, s, False)))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind, such as ``<EMAIL>``; null stays null."""
    found = find_personal_data(docs, train_span_model(docs))
    clean = masked(F.col("text"), F.concat("known", "added"), KINDS)
    return found.withColumn("text", clean).select(*docs.columns)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known kinds and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_span_model(docs))
    return found.select("doc_id", *[count_of(F.col("known"), k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listing(F.col("known"), KINDS), 256).alias("base_sha256"),
                        listing(F.concat("known", "added"), KINDS).alias("spans"))

"""Find secrets in texts: known shapes first, then strings that look random.

A long token without a known shape is judged by the Shannon entropy of a window that
slides over it. When a character enters or leaves the window, only its own term of the
sum changes, so each step costs the same. The threshold depends on the token's character
class, and an allow-list keeps harmless long strings out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import table
from perkspark.llm.spans import count_of, free_of, listing, spans

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"

WINDOW = 20
TOKEN = "[A-Za-z0-9+/_=-]{%d,}" % WINDOW
#: Least entropy, in bits a character, by what a token is made of. Few ordinary words of 20 letters or more reach 3.7.
#: Of random keys, 94 % of 20 letters in mixed case do, and in lower case 46 % of 20 letters and 84 % of 32.
LIMITS = {"hex": 3.1, "mixed": 3.8, "letters": 3.7}
#: Long strings that are no secrets: UUIDs, paths and slugs of plain words, one repeated character.
ALLOWED = [r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^[/_-]?([A-Za-z]{1,19}+[/_-]++)*+[A-Za-z]{0,19}$", r"^(.)\1*+$"]


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access key ids and long hex strings."""
    return F.concat(
        spans(text, "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8),
        spans(text, "access", ACCESS, needs="AKIA"),
        spans(text, "hex", HEX))


def window_entropy(token: Column, window: int = WINDOW) -> Column:
    """The highest entropy (bits a character) of any ``window`` consecutive characters.

    With n_c of each character c in the window, the entropy is log2(window) minus the sum of
    n_c * log2(n_c) over the window; the sum is kept up to date as characters come and go.
    """
    term = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    at = lambda n: F.element_at(term, n + 1)
    count = lambda part, c: F.length(part) - F.length(F.replace(part, c, F.lit("")))

    def step(acc: Column, i: Column) -> Column:
        last = acc["part"]
        full = F.length(last) == window
        out = F.when(full, last.substr(1, 1)).otherwise("")
        gone = F.when(full, count(last, out)).otherwise(0)
        less = F.when(gone > 0, at(gone) - at(gone - 1)).otherwise(0.0)
        rest = F.when(full, last.substr(2, window)).otherwise(last)
        new = token.substr(i, F.lit(1))
        n = count(rest, new)
        total = acc["total"] - less + at(n + 1) - at(n)
        return F.struct(F.concat(rest, new).alias("part"), total.alias("total"),
                        F.when(i >= window, F.least(acc["low"], total)).otherwise(acc["low"]).alias("low"))

    start = F.struct(F.lit("").alias("part"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.length(token)), start, step,
                       lambda acc: F.lit(math.log2(window)) - acc["low"] / window)


def looks_random(token: Column) -> Column:
    kind_limit = (F.when(token.rlike("^[0-9a-fA-F]+$"), LIMITS["hex"])
                  .when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), LIMITS["mixed"]).otherwise(LIMITS["letters"]))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    return F.when(allowed, False).otherwise(window_entropy(token) >= kind_limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (a column ``text``, any others) with ``known`` and ``random``, two arrays of spans.

    Every text is searched whole. Null and empty texts have no spans; a random string that
    overlaps a known secret isn't listed again.
    """
    text = F.col("text")
    return (docs.withColumn("known", known_secrets(text))
            .withColumn("random", free_of(spans(text, "entropy", TOKEN), F.col("known")))
            .withColumn("random", F.filter("random", lambda s: looks_random(s["match"]))))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_of(F.col("known"), k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listing(F.col("known"), KINDS), 256).alias("base_sha256"),
        listing(F.concat("known", "random"), KINDS).alias("spans"))

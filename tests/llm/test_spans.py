"""Spans in long texts, and against plain Python."""

import random
import re
import time

from pyspark.sql import functions as F

from perkspark.llm import spans as S
from perkspark.llm.personal_data import mask_personal_data


def test_spans_and_masks_equal_plain_python(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choice(["a1", "b", " ", "é", "22"]) for _ in range(n)) for n in (0, 3, 40, 3000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    words, digits = S.spans(F.col("t"), "word", "[a-zé]+"), S.spans(F.col("t"), "digit", "a?[0-9]{2,}")
    got = df.select("t", words.alias("w"), S.free_of(words, digits).alias("free"), S.masked(F.col("t"), digits, ["digit"]).alias("m")).collect()
    for r in got:
        t = r["t"] or ""
        w, d = ([m.span() for m in re.finditer(p, t)] for p in ("[a-zé]+", "a?[0-9]{2,}"))
        assert [(s["start"], s["end"]) for s in r["w"]] == w
        assert sorted((s["start"], s["end"]) for s in r["free"]) == [(a, b) for a, b in w if not any(a < y and x < b for x, y in d)]
        assert (r["m"] or "") == re.sub("a?[0-9]{2,}", "<DIGIT>", t)


def test_time_grows_with_the_text(spark):
    # Made-up addresses.
    def seconds(n):
        docs = spark.createDataFrame([(1, " ".join(f"p{i}@host.org" for i in range(n)))], "doc_id long, text string")
        start = time.time()
        mask_personal_data(docs).write.format("noop").mode("overwrite").save()
        return time.time() - start
    seconds(100)
    short, long = seconds(2_000), seconds(16_000)
    assert long < 20 * max(short, 0.5)

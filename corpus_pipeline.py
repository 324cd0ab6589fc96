"""Turns raw documents into packed training sequences, in five stages.

Each stage reads what its predecessor wrote, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.llm.common import saved, table, without, without_repeats
from perkspark.llm.decontamination import find_contamination
from perkspark.llm.packing import pack_documents
from perkspark.llm.personal_data import mask_personal_data
from perkspark.llm.shingle_join import link_rows
from perkspark.llm.toxicity import grade_texts, train_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the toxic ones."""
    model = train_severity(docs, table(spark, sf_dir, "labels"))
    return grade_texts(docs, model).where("not toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id. Texts without words all stay."""
    key = ["doc_id", "text_hash"]
    links = saved(link_rows(docs).where("n_shingles > 0").select(*key, "first"), "near-copies")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    repeated = links.where("first").groupBy(key).count().where("count > 1")
    return without_repeats(without(hashed, links.where("not first"), key), repeated, key).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a passage of the benchmark, exactly or nearly."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark")).where("near_item_ids is not null")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    return without(hashed, found, ["doc_id", "text_hash"]).select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of the documents, and where it lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

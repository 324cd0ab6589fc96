"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkspark.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_ID = -(2 ** 63)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives the
    optimizer the true size of the table, so that it broadcasts small ones only.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_whole_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``; null ids become ``NO_ID``, since pandas would turn a column with nulls into rounded floats."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")


def in_slices(batches: Iterator[pd.DataFrame], rows: int = 250) -> Iterator[pd.DataFrame]:
    """The batches in slices of a few rows, for tasks that make much more of a row than it holds."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` on a task's batches; afterwards, freed memory goes back to the system.

    Spark keeps its Python workers for later tasks. What they don't return stays beside whatever runs next.
    """
    @wraps(run)
    def tidied(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
            trim(0)

    return tidied


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def row_key(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the join key (``_id``, ``_hash``), which is never null.

    Rows that repeat both id and text share a key, and so get the same result.
    """
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"),
                       F.xxhash64("text").alias("_hash"))


def small(keys: DataFrame, name: str, broadcast_rows: int = 2_000_000) -> DataFrame:
    """``keys`` saved, and broadcast in joins if there are few enough; more are joined by a shuffle."""
    keys = saved(keys, name)
    return F.broadcast(keys) if keys.count() <= broadcast_rows else keys


def without(docs: DataFrame, unwanted: DataFrame, keys: list[str]) -> DataFrame:
    """``docs`` without the rows whose ``keys`` are in ``unwanted``; null keys match null ones."""
    unwanted = small(unwanted.select(keys).distinct(), "unwanted")
    same = F.lit(True)
    for k in keys:
        same = same & docs[k].eqNullSafe(unwanted[k])
    return docs.join(unwanted, same, "left_anti")


def without_repeats(docs: DataFrame, repeated: DataFrame, keys: list[str]) -> DataFrame:
    """``docs`` with one row for each value of ``keys`` that is in ``repeated``; other rows stay as they are."""
    repeated = saved(repeated.select(keys).distinct(), "repeated")
    if repeated.isEmpty():
        return docs
    same = F.lit(True)
    for k in keys:
        same = same & docs[k].eqNullSafe(repeated[k])
    order = Window.partitionBy(*keys).orderBy(F.xxhash64(*docs.columns))
    one = docs.join(repeated, same, "left_semi").withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")
    return docs.join(repeated, same, "left_anti").union(one)

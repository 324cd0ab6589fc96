"""Read the raw tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkspark.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as a DataFrame, with the declared schema (no inference)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, d).raw_rh``.

    Tables given by name replace the folder's.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **given: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

"""Relational reporting database: bulk load tables, read tables or queries back in parallel.

Writes go through Spark's JDBC sink in batches, one connection per task; a
``truncate`` overwrite keeps the target table's definition. Reads split on a
numeric column into ``num_partitions`` ranges, each read by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
               batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Load ``df`` into ``table``; ``overwrite`` truncates instead of dropping the table."""
    out = df.repartition(num_partitions) if num_partitions else df
    (out.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("truncate", "true")
     .options(**(properties or {})).mode(mode).save())


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8, fetch_size: int = 10000) -> DataFrame:
    """A table, or a query in parentheses with an alias, read in ``num_partitions`` ranges."""
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
         .option("fetchsize", fetch_size).options(**(properties or {})))
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions))
    return r.load()


def publish_reporting_tables(employees: DataFrame, gold: DataFrame, url: str, properties: dict | None = None) -> None:
    """Load the employees and gold tables into the reporting database."""
    write_jdbc(employees, url, "employees", properties)
    write_jdbc(gold, url, "avantages_calcules", properties)

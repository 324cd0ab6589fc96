"""Stream sources, triggers and idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from perkspark.sources.layers import path_exists


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of a table as a stream, new ones included; the table is a folder or one file."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may also name a single file.
    path = path.rstrip("/")
    return r.parquet(f"{path[:-1]}[{path[-1]}]")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder; a replay of the batch replaces it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(root, batch_id))


def run(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream; ``available_now`` processes what is there and stops (tests, backfills)."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root`` (without the batch id column)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", root).parquet(root)
    return df.select(schema.fieldNames())

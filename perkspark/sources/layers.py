"""Layer snapshots on files: write a DataFrame, count what was written, read it back.

Row counts come from ``DataFrame.observe`` on the write itself, so no second pass
over the data is needed. Parquet is the default; any Spark file format (Delta when
its connector is installed) can be named with ``fmt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkspark.functions.labels import month_start


def write_layer(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None, dynamic_partitions: bool = False) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    ``dynamic_partitions`` replaces only the partitions present in ``df`` (the other
    partitions of the table stay untouched).
    """
    obs = Observation()
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)
    return int(obs.get.get("rows", 0) or 0)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def filed_by_month(activities: DataFrame) -> DataFrame:
    """Activities with ``mois``, dealt out for files partitioned by it.

    Each task sorts its rows by month before it writes them. Spark deals them out in parts of an even size first,
    so that this sort stays small whatever the size of the input files.
    """
    return activities.withColumn("mois", month_start("date_debut")).hint("rebalance", "mois")


def snapshot_bronze_activities(activities: DataFrame, path: str, mode: str = "overwrite",
                               fmt: str = "parquet") -> int:
    """Write activities untransformed plus ``mois``, partitioned by month.

    An empty input writes nothing and keeps the previous snapshot (returns 0).
    """
    if activities.isEmpty():
        return 0
    return write_layer(filed_by_month(activities), path, mode, fmt, partition_by=["mois"])


def write_gold_version(gold: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the rows of the gold versions present in ``gold``; other versions stay."""
    return write_layer(gold, path, "overwrite", fmt, partition_by=["params_version"], dynamic_partitions=True)


CSV_TIMES = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def export_csv(datasets: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Each dataset as UTF-8 CSV files with a header and byte-order mark, one folder each.

    Fields holding a delimiter, quote or line break are quoted with quotes doubled;
    NULL is an empty field and an empty text is two quotes; times have microseconds; values keep their leading and trailing spaces. The byte-order mark is the first character of the first
    header name, so every file of the folder starts with it. Rows keep the dataset's
    order (a sorted dataset is range-partitioned, files follow the ranges).
    """
    counts = {}
    for name, df in datasets.items():
        first, *rest = df.columns
        out = df.withColumnRenamed(first, "﻿" + first)
        obs = Observation()
        (out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("header", True).option("quote", '"').option("escape", '"')
         .option("emptyValue", '""').option("timestampNTZFormat", CSV_TIMES).option("nullValue", "").option("encoding", "UTF-8")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{out_dir.rstrip('/')}/{name}"))
        counts[name] = int(obs.get.get("rows", 0) or 0)
    return counts


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported dataset back with its schema (byte-order mark included in the header)."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("nullValue", "\0").option("timestampNTZFormat", CSV_TIMES)
            .option("multiLine", True).option("encoding", "UTF-8").schema(schema).csv(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """A small text file (overwritten), e.g. a step-completion marker or a watermark."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)

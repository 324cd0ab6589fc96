"""Runs of equal rows and overlapping intervals, also where one key holds most rows.

A window over a whole key puts that key in one task. These functions cut each key's rows into chunks along
their order, look at neighbours inside a chunk, and carry only one summary row per chunk across its borders.
A chunk is any value that never falls along the order, such as a month for rows in order of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    same = F.lit(True)
    for k in keys:
        same = same & a[k].eqNullSafe(b[k])
    return same


def with_series(rows: DataFrame, keys: list[str], order: list[str], same: list[Column], chunk: Column) -> DataFrame:
    """Add ``serie``: the number, from 1 per key, of the run of consecutive rows that agree in ``same``.

    NULL agrees with NULL, in ``same`` and in ``keys``. ``order`` must not tie within a key.
    """
    rows = rows.withColumns({"_chunk": chunk, "_same": F.struct(*[c.alias(f"s{i}") for i, c in enumerate(same)])})
    before = F.lag("_same").over(Window.partitionBy(*keys, "_chunk").orderBy(*order))
    # The struct itself is never NULL, so a NULL here marks the chunk's first row.
    rows = rows.withColumn("_before", before).withColumn(
        "_new", F.col("_before").isNotNull() & (F.col("_before") != F.col("_same")))
    place = F.struct(*order)
    ends = rows.groupBy(*keys, "_chunk").agg(F.min_by("_same", place).alias("_first"), F.max_by("_same", place).alias("_last"),
                                             F.count_if("_new").alias("_inner"))
    chunks = Window.partitionBy(*keys).orderBy("_chunk")
    ends = ends.withColumn("_new_here", (~F.lag("_last").over(chunks).eqNullSafe(F.col("_first"))).cast("long"))
    ends = ends.select(*keys, "_chunk", (F.sum(F.col("_new_here") + F.col("_inner")).over(chunks) - F.col("_inner")).alias("_base"))
    inner = F.sum(F.col("_new").cast("long")).over(Window.partitionBy(*keys, "_chunk").orderBy(*order))
    numbered = rows.withColumn("_n", inner)
    return (numbered.join(ends, _same_keys(numbered, ends, [*keys, "_chunk"]))
            .select(*[numbered[c] for c in rows.columns if not c.startswith("_")], (F.col("_base") + F.col("_n")).alias("serie")))


def with_next_start(series: DataFrame, keys: list[str], start: str, name: str) -> DataFrame:
    """Add ``name``: the ``start`` of the key's next series, NULL for its last (one row per key and ``serie``)."""
    rest = [c for c in series.columns if c not in keys and c != "serie"]
    own = F.struct(F.col("serie"), F.struct(*rest).alias("own"), F.lit(None).cast(series.schema[start].dataType).alias("next"))
    ahead = F.struct((F.col("serie") - 1).alias("serie"), F.lit(None).cast(series.select(F.struct(*rest)).schema[0].dataType).alias("own"),
                     F.col(start).alias("next"))
    return (series.select(*keys, F.inline(F.array(own, ahead))).groupBy(*keys, "serie")
            .agg(F.first("own", True).alias("own"), F.first("next", True).alias("next")).where("own is not null")
            .select(*keys, "serie", "own.*", F.col("next").alias(name)))


def count_sessions(intervals: DataFrame, key: str, start: str, end: str, chunk: Column) -> DataFrame:
    """Per key: ``nb_intervals`` and ``nb_sessions``, the groups of intervals that share an instant, directly or through others.

    An interval holds its start and every later instant before its end. ``end`` must be after ``start``.
    """
    rows = intervals.select(key, F.col(start).alias("_start"), F.col(end).alias("_end"), chunk.alias("_chunk"))
    reached = F.max("_end").over(Window.partitionBy(key, "_chunk").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_reached", reached)
    ends = rows.groupBy(key, "_chunk").agg(F.max("_end").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, "_chunk", F.max("_last").over(earlier).alias("_carried"))
    opens = F.coalesce(F.col("_start") >= F.greatest("_reached", "_carried"), F.lit(True))
    return (rows.join(ends, [key, "_chunk"]).groupBy(key)
            .agg(F.count("*").alias("nb_intervals"), F.count_if(opens).alias("nb_sessions")))

"""The streaming jobs. Each takes a source stream and output folders and returns the query."""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.functions.labels import month_start
from perkspark.operators import gold as G
from perkspark.operators import notify as N
from perkspark.operators import reports as R
from perkspark.operators.quality import DEFAULT_WINDOW
from perkspark.operators.submissions import VALIDATED_COLUMNS, validate_submissions
from perkspark.schemas import ACTIVITIES
from perkspark.sources.layers import filed_by_month
from perkspark.streaming.common import read_batches, run, write_batch

# ---------------------------------------------------------------- intake of form posts


def stream_activity_intake(posts: DataFrame, activities_root: str, quarantine_root: str, checkpoint: str,
                           available_now: bool = True):
    """Validate posts as they arrive; accepted rows to the activity table, the rest to quarantine.

    Retried posts share an id and are dropped by the stateful dedup (no watermark, so
    a post is never lost for arriving late).
    """
    checked = validate_submissions(posts.dropDuplicates(["id"]), dedupe=False)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("reject_reason").isNull()).select(ACTIVITIES.fieldNames()),
                    activities_root, batch_id)
        write_batch(batch.where(F.col("reject_reason").isNotNull()).select("id", "created_at", "reject_reason"),
                    quarantine_root, batch_id)
        batch.unpersist()

    return run(checked.select(VALIDATED_COLUMNS).writeStream.foreachBatch(sink), checkpoint, available_now)


def read_intake(spark: SparkSession, activities_root: str) -> DataFrame:
    return read_batches(spark, activities_root, ACTIVITIES)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL("id bigint, created_at timestamp_ntz, reject_reason string")
    return read_batches(spark, quarantine_root, schema)


# ---------------------------------------------------------------- bronze landing

def stream_bronze_activities(activities: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True):
    """Land rows untransformed (copies included) with ``mois``, in the exactly-once file sink."""
    writer = filed_by_month(activities).writeStream.format("parquet").option("path", bronze_path).partitionBy("mois")
    return run(writer, checkpoint, available_now)


# ---------------------------------------------------------------- notifications outbox

def stream_notifications(activities: DataFrame, employees: DataFrame, outbox_root: str, checkpoint: str,
                         sender: Callable[[dict], bool] | None = None, dry_run: bool = True,
                         available_now: bool = True):
    """One outbox row per new manual activity id, with message, payload and sent flag.

    The id dedup state survives restarts, and each micro-batch is written to its own
    folder, so a replayed batch rewrites the same rows and no id gets two rows.
    """
    manual = activities.where(F.col("source") == "manual").dropDuplicates(["id"])
    notes = N.build_notifications(manual, employees)

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = N.deliver(batch, sender, dry_run).select(N.NOTIFICATION_COLUMNS)
        write_batch(out, outbox_root, batch_id)

    return run(notes.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_outbox(spark: SparkSession, outbox_root: str) -> DataFrame:
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(
        "id bigint, employee_id string, nom string, prenom string, bu string, sport_type string, "
        "distance_label string, duration_label string, message string, payload string, sent boolean")
    return read_batches(spark, outbox_root, schema)


# ---------------------------------------------------------------- monthly activity

def stream_monthly_groups(activities: DataFrame, groups_path: str, checkpoint: str, available_now: bool = True):
    """Keep the additive sums of the monthly dataset per (employee, sport, month, source).

    Rows count in the month of their start however late they arrive; copies of an
    id count once. The state is the group table itself (far smaller than the
    activities); each trigger rewrites it whole.
    """
    groups = R.monthly_groups(activities.dropDuplicates(["id"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(groups_path)

    return run(groups.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, available_now)


def monthly_from_stream(spark: SparkSession, groups_path: str, employees: DataFrame) -> DataFrame:
    return R.monthly_from_groups(spark.read.parquet(groups_path), employees)


# ---------------------------------------------------------------- trailing counts

TRAIL_SCHEMA = "id bigint, employee_id string, date_debut timestamp_ntz, mois date"


def stream_trailing_store(activities: DataFrame, store_root: str, checkpoint: str, available_now: bool = True):
    """Append each new activity id once to a month-partitioned store of (id, employee, start)."""
    new = (activities.select("id", "employee_id", "date_debut").dropDuplicates(["id"])
           .withColumn("mois", month_start("date_debut")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store_root, batch_id, partition_by=["mois"])

    return run(new.writeStream.foreachBatch(sink), checkpoint, available_now)


def trailing_from_store(spark: SparkSession, store_root: str, window_days: int,
                        anchor: dt.datetime | None = None) -> DataFrame:
    """Counts over the trailing window, anchored at the greatest start seen.

    The month partitions older than the window are pruned before the scan.
    """
    from pyspark.sql.types import StructType
    store = read_batches(spark, store_root, StructType.fromDDL(TRAIL_SCHEMA))
    if anchor is None:
        got = store.agg(F.max("date_debut")).first()[0]
        if got is None:
            return G.trailing_activity_counts(store, window_days)
        anchor = got
    first_month = (anchor - dt.timedelta(days=window_days)).date().replace(day=1)
    return G.trailing_activity_counts(store.where(F.col("mois") >= F.lit(first_month)), window_days, anchor)


# ---------------------------------------------------------------- activity quality

def stream_activity_quality_state(activities: DataFrame, state_path: str, checkpoint: str,
                                  window=DEFAULT_WINDOW, available_now: bool = True):
    """Running per-employee tallies of the activity rules (distance, window), copies once.

    Kept per employee number so that the foreign-key rule can be decided at read
    time against the current employees table.
    """
    start = F.lit(window[0]).cast("timestamp_ntz")
    end = F.lit(window[1]).cast("timestamp_ntz")
    d = F.col("date_debut")
    tallies = (activities.select("id", "employee_id", "distance_m", "date_debut").dropDuplicates(["id"])
               .groupBy("employee_id")
               .agg(F.count("distance_m").alias("dist_total"),
                    F.count_if(F.col("distance_m") <= 0).alias("dist_fail"),
                    F.count(F.lit(1)).alias("date_total"),
                    F.count_if((d < start) | (d > end)).alias("date_fail")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_path)

    return run(tallies.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, available_now)


def quality_from_state(spark: SparkSession, state_path: str, employees: DataFrame) -> DataFrame:
    s = spark.read.parquet(state_path)
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_k")).distinct()
    j = s.join(known, "employee_id", "left")
    a = j.agg(F.sum("dist_total").alias("t1"), F.sum("dist_fail").alias("f1"),
              F.count(F.lit(1)).alias("t2"), F.count_if(F.col("_k").isNull()).alias("f2"),
              F.sum("date_total").alias("t3"), F.sum("date_fail").alias("f3"))

    def row(name, sev, t, f):
        tt = F.coalesce(F.col(t), F.lit(0)).cast("bigint")
        ff = F.coalesce(F.col(f), F.lit(0)).cast("bigint")
        return F.struct(F.lit(name).alias("regle"), F.lit(sev).alias("severite"), tt.alias("nb_total"),
                        ff.alias("nb_echecs"), (ff == 0).alias("resultat"))

    return a.select(F.inline(F.array(
        row("distance_sport_positive", "BLOQUANT", "t1", "f1"),
        row("employee_id_fk", "BLOQUANT", "t2", "f2"),
        row("dates_strava_fenetre_2025", "WARNING", "t3", "f3"))))

"""Streams reach the batch results, and a restart from the checkpoint adds nothing."""

import os

from pyspark.sql import functions as F

from perkspark.operators import quality as Q
from perkspark.operators import reports as R
from perkspark.operators.gold import trailing_activity_counts
from perkspark.plans.pipeline import Pipeline
from perkspark.schemas import ACTIVITIES
from perkspark.streaming import jobs as S
from perkspark.streaming.common import file_stream

from conftest import sf


def same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(a.collect(), key=key) == sorted(b.select(a.columns).collect(), key=key)


def split_source(spark, df, folder, parts=3):
    """Write the table as several files, one per arrival slice, so a stream sees them one by one."""
    for i in range(parts):
        df.where(F.pmod(F.col("id"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_monthly_stream_equals_batch_after_restart(spark, scratch):
    d = sf("sf0.001")
    p = Pipeline(spark, d)
    src = f"{scratch}/src"
    split_source(spark, p.activities, src)
    files = sorted(f"{src}/{x}" for x in os.listdir(src))
    ck, out = f"{scratch}/ck", f"{scratch}/groups"
    stream = lambda: spark.readStream.schema(ACTIVITIES).option("maxFilesPerTrigger", 1).parquet(f"{src}/*/*.parquet")
    S.stream_monthly_groups(stream(), out, ck).awaitTermination()
    S.stream_monthly_groups(stream(), out, ck).awaitTermination()
    got = S.monthly_from_stream(spark, out, p.employees)
    assert len(files) == 3 and same(got, R.monthly_activity(p.activities, p.employees))


def test_trailing_and_quality_streams_equal_batch(spark, scratch):
    d = sf("sf0.001")
    p = Pipeline(spark, d)
    acts = lambda: file_stream(spark, f"{d}/strava_activities.parquet", ACTIVITIES)
    S.stream_trailing_store(acts(), f"{scratch}/store", f"{scratch}/ck1").awaitTermination()
    S.stream_trailing_store(acts(), f"{scratch}/store", f"{scratch}/ck1").awaitTermination()
    got = S.trailing_from_store(spark, f"{scratch}/store", 365)
    assert same(got, trailing_activity_counts(p.activities, 365))
    S.stream_activity_quality_state(acts(), f"{scratch}/q", f"{scratch}/ck2").awaitTermination()
    q = S.quality_from_state(spark, f"{scratch}/q", p.employees)
    batch = Q.check_rules(Q.suite_rules("strava"), p.params, employees=p.employees, activities=p.activities)
    assert same(q, batch.select("regle", "severite", "nb_total", "nb_echecs", "resultat"))

"""Edge cases of forms, means, exports, parameters, generated ids and streams over folders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from perkspark.functions.clean import id_from_text
from perkspark.functions.numeric import mean_half_up
from perkspark.operators.audit import RunLog
from perkspark.operators.params import load_parameters
from perkspark.operators.reports import monthly_from_groups, monthly_groups
from perkspark.operators.synth import generate_activities
from perkspark.plans import jobs, queries
from perkspark.sources import layers
from tests.conftest import sf

AT = dt.datetime(2025, 3, 1, 12)


def test_a_mean_just_below_a_half_is_rounded_down(spark):
    rows = spark.range(2500).select(F.when(F.col("id") == 0, 10.124).otherwise(10.125).alias("v"))
    assert float(rows.agg(mean_half_up("v", 2, "decimal(10,2)")).first()[0]) == 10.12
    assert float(rows.where("id > 0").agg(mean_half_up("v", 2, "decimal(10,2)")).first()[0]) == 10.13
    assert float(rows.where("id > 0").agg(mean_half_up(-F.col("v"), 2, "decimal(10,2)")).first()[0]) == -10.13
    assert rows.where("id < 0").agg(mean_half_up("v", 2, "decimal(10,2)")).first()[0] is None


def test_a_monthly_mean_is_rounded_once(spark):
    # 25,000 activities of 10.125 km, one of them a metre shorter: the mean is just below the half.
    acts = spark.range(25000).select(
        F.lit("7").alias("employee_id"), F.lit("Running").alias("sport_type"), F.lit(AT).cast("timestamp_ntz").alias("date_debut"),
        F.lit("manual").alias("source"), F.when(F.col("id") == 0, 10124.0).otherwise(10125.0).alias("distance_m"), F.lit(90).alias("duree_s"))
    people = spark.createDataFrame([("7", "N", "P", "B")], "id string, nom string, prenom string, bu string")
    row = monthly_from_groups(monthly_groups(acts), people).first()
    assert (float(row["distance_moy_km"]), float(row["duree_moy_min"]), float(row["distance_tot_km"])) == (10.12, 1.5, 253125.0)


def test_generated_ids_are_unique_for_large_row_ids(spark):
    # Invented roster: row ids far apart, repeated and missing.
    ids = [(a, b) for a in (0, 1, 2, 2 ** 40) for b in (None, 0, 1, 2 ** 27, 2 ** 27 + 1, 2 ** 50)] + [(1, 1)]
    roster = spark.createDataFrame([("7", "Running", a, b) for a, b in ids],
                                   "id_salarie string, sport_type string, sport_row_id long, rh_row_id long")
    made = generate_activities(roster, id_base=100)
    low, high, n, unique = made.agg(F.min("id"), F.max("id"), F.count("*"), F.count_distinct("id")).first()
    assert n == unique > 0 and low >= 100 and high < 100 + len(ids) * 60 + 5


def test_csv_keeps_microseconds_and_empty_texts(spark, scratch):
    df = spark.createDataFrame([("a", "", dt.datetime(2025, 1, 2, 3, 4, 5, 678901)), ("b", None, AT)],
                               "k string, v string, t timestamp_ntz")
    layers.export_csv({"x": df}, scratch)
    assert sorted(layers.read_csv_export(spark, f"{scratch}/x", df.schema).collect()) == sorted(df.collect())


def test_typed_values(spark):
    config = spark.createDataFrame([("seuil_marche_km", "NaN"), ("fenetre_activites_j", "30d")], "cle string, valeur string")
    plain = load_parameters(config.limit(0)).first()
    assert load_parameters(config).first() == plain
    ids = spark.createDataFrame([("9007199254740993",), ("1.0000749E+07",)], "v string")
    assert [r[0] for r in ids.select(id_from_text(F.col("v"))).collect()] == ["9007199254740993", "10000749"]


def test_steps_have_durations(spark, scratch):
    log = RunLog(spark, f"{scratch}/runs", "flow")
    spark.range(10).count()
    log.log("step", "SUCCESS", AT)
    assert log.read().first()["duree_ms"] > 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest tables, each as a folder of part files."""
    out = tmp_path_factory.mktemp("parts")
    for name in ("raw_rh", "raw_sport", "strava_activities", "submissions", "gmaps_cache", "routes", "config"):
        spark.read.parquet(f"{sf('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_generated_ids_are_unique(spark, folder):
    made = jobs.generate_activities_job(spark, folder)
    kept = spark.read.parquet(f"{folder}/strava_activities.parquet").where("source is null or source <> 'generator'")
    assert made.count() == made.select("id").distinct().count() > 0
    assert made.join(kept, "id").isEmpty()

"""Plan properties: filters reach the scan, no Python in the hot path, skew-safe joins."""

from pyspark.sql import functions as F

from perkspark.operators import reports as R
from perkspark.operators.joins import salted_left_join
from perkspark.plans.pipeline import Pipeline

from conftest import sf


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_to_the_scan(spark):
    acts = Pipeline(spark, sf("sf0.001")).activities
    text = plan_text(R.frequent_athletes(acts, 2025))
    assert "PushedFilters: [IsNotNull(date_debut), GreaterThanOrEqual(date_debut" in text


def test_scan_reads_only_needed_columns(spark):
    acts = Pipeline(spark, sf("sf0.001")).activities
    text = plan_text(R.top_athletes(acts))
    assert "ReadSchema: struct<id:bigint,employee_id:string>" in text


def test_benefit_reports_run_without_python(spark):
    p = Pipeline(spark, sf("sf0.001"))
    for df in (R.bu_overview(p.benefits), p.monthly, R.sport_summary(p.activities)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_salted_join_equals_plain_join(spark):
    # made-up facts: one hot key, a NULL key, an unknown key
    facts = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(600)] + [(1000, None), (1001, "nobody")],
        "id long, emp string")
    dim = spark.createDataFrame([("hot", "H"), ("k0", "A"), ("k3", "B")], "key string, name string")
    salted = salted_left_join(facts, "emp", "id", dim, "key").select("id", "emp", "name")
    plain = facts.join(dim, facts["emp"] == dim["key"], "left").select("id", "emp", "name")
    assert sorted(salted.collect()) == sorted(plain.collect())
    assert salted.count() == facts.count()


def test_activity_lookup_equals_plain_join(spark):
    p = Pipeline(spark, sf("odd"))
    got = R.activity_with_employee(p.activities, p.employees)
    acts = p.activities.dropDuplicates(["id"])
    e = p.employees.select(F.col("id").alias("_e"), "nom", "prenom", "bu")
    want = acts.join(e, acts["employee_id"] == e["_e"], "left").drop("_e")
    assert got.count() == want.count() == acts.count()
    assert got.select("id", "nom").exceptAll(want.select("id", "nom")).count() == 0


def test_top_k_distinct_with_many_copies(spark):
    # made-up rows: the newest ids are delivered five times each, so the first k rows hold few ids
    rows = [(i, i * 10) for i in range(200)] + [(i, i * 10) for i in range(190, 200)] * 4
    df = spark.createDataFrame(rows, "id long, t long")
    got = R.top_k_distinct(df, [F.desc("t"), F.desc("id")], 15).collect()
    assert [r["id"] for r in got] == list(range(199, 184, -1))
    assert R.top_k_distinct(df, [F.desc("t")], 500).count() == 200


def test_recent_activities_equals_brute_force(spark):
    p = Pipeline(spark, sf("odd"))
    got = [r["id"] for r in R.recent_activities(p.activities, p.employees, 10).collect()]
    rows = p.activities.select("id", "created_at").distinct().collect()
    rows.sort(key=lambda r: (r["created_at"] is not None, r["created_at"] or 0, r["id"]), reverse=True)
    assert got == [r["id"] for r in rows[:10]]

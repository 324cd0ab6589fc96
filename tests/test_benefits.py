"""Eligibility, bonus rounding and the trailing window, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from perkspark.operators.gold import compute_benefits, eligibility_by_month_end, trailing_activity_counts
from perkspark.operators.params import Params
from perkspark.operators.silver import commute_eligible, latest_sport_declaration
from perkspark.schemas import ACTIVITIES, EMPLOYEES


def test_commute_eligibility_truth_table(spark):
    rows = [("marche_running", 10.0, True), ("marche_running", 15.0, True), ("velo_trottinette", 20.0, True),
            ("marche_running", 16.0, False), ("velo_trottinette", 26.0, False), ("transports_commun", 5.0, False),
            ("vehicule", 3.0, False), ("marche_running", None, False), (None, 5.0, False),
            ("velo_trottinette", 25.0, True)]
    df = spark.createDataFrame(rows, "mode string, km double, want boolean")
    got = df.select(commute_eligible("mode", "km", 15.0, 25.0).alias("e"), "want").collect()
    assert all(r["e"] == r["want"] for r in got)


def _employee(spark, rows):
    full = []
    for emp_id, salary, eligible in rows:
        full.append((emp_id, None, None, None, None, None, salary, None, None, None, None, None, None, None,
                     None, eligible, None))
    return spark.createDataFrame(full, EMPLOYEES)


def _acts(spark, rows):
    return spark.createDataFrame(
        [(i, e, d, None, "Running", None, None, None, "generator", None) for i, e, d in rows], ACTIVITIES)


def test_bonus_rounds_half_up_and_null_salary_gives_zero(spark):
    emp = _employee(spark, [("1", Decimal("30002.50"), True), ("2", None, True), ("3", Decimal("40000"), False)])
    acts = _acts(spark, [(1, "1", dt.datetime(2025, 1, 1))])
    g = compute_benefits(emp, acts, Params(), dt.date(2026, 1, 1), dt.datetime(2026, 1, 1))
    got = {r["employee_id"]: r["montant_prime"] for r in g.collect()}
    assert got == {"1": Decimal("1500.13"), "2": Decimal("0.00"), "3": Decimal("0.00")}


def test_window_bound_is_inclusive_to_the_microsecond(spark):
    anchor = dt.datetime(2025, 12, 31, 12, 0, 0)
    edge = anchor - dt.timedelta(days=365)
    acts = _acts(spark, [(1, "a", anchor), (2, "a", edge), (3, "a", edge - dt.timedelta(microseconds=1)),
                         (4, "b", edge - dt.timedelta(microseconds=1)), (1, "a", anchor)])
    got = {r["employee_id"]: r["nb_activites_12m"] for r in trailing_activity_counts(acts, 365).collect()}
    assert got == {"a": 2}


def test_wellbeing_threshold_is_inclusive(spark):
    emp = _employee(spark, [("1", Decimal("1000"), False), ("2", Decimal("1000"), False)])
    start = dt.datetime(2025, 6, 1)
    rows = [(i, "1", start + dt.timedelta(hours=i)) for i in range(15)]
    rows += [(100 + i, "2", start + dt.timedelta(hours=i)) for i in range(14)]
    g = compute_benefits(emp, _acts(spark, rows), Params(), dt.date(2026, 1, 1), dt.datetime(2026, 1, 1))
    got = {r["employee_id"]: (r["eligible_jours_be"], r["nb_jours_bienetre"]) for r in g.collect()}
    assert got == {"1": (True, 5), "2": (False, 0)}


def test_latest_declaration_normalises_before_ranking(spark):
    raw = spark.createDataFrame(
        [(1, "7", "Judo", None, "f"), (2, "7.0", "Boxe", None, "f"), (3, "7", None, None, "f"),
         (4, "8", "nan", None, "f"), (5, " 9 ", "runing ", None, "f")],
        "id long, id_salarie string, pratique_sport string, inserted_at timestamp_ntz, source_file string")
    got = {r["id"]: r["sport_declare"] for r in latest_sport_declaration(raw).collect()}
    assert got == {"7": "Boxe", "9": "Running"}


def test_activities_of_unknown_employees_add_no_gold_row(spark):
    emp = _employee(spark, [("1", Decimal("1000"), False)])
    acts = _acts(spark, [(1, "1", dt.datetime(2025, 1, 1)), (2, "999", dt.datetime(2025, 1, 2))])
    g = compute_benefits(emp, acts, Params(), dt.date(2026, 1, 1), dt.datetime(2026, 1, 1))
    assert [r["employee_id"] for r in g.collect()] == ["1"]
    assert g.where(F.col("employee_id") == "1").first()["nb_activites_12m"] == 1


def test_month_end_counts_copy_no_activity(spark):
    at = dt.datetime
    made_up = [(1, "1", at(2025, 1, 31, 23), at(2025, 2, 1)), (1, "1", at(2025, 1, 31, 23), at(2025, 2, 1)),
               (2, "1", at(2025, 3, 1), None), (3, "1", at(2024, 2, 2), at(2024, 2, 2)), (4, "2", at(2025, 5, 1), at(2025, 5, 1)),
               (5, "9", at(2025, 5, 1), at(2025, 5, 1))]
    acts = spark.createDataFrame(made_up, "id long, employee_id string, date_debut timestamp_ntz, created_at timestamp_ntz")
    emp = _employee(spark, [("1", Decimal("1000"), False), ("2", None, False)])
    got = eligibility_by_month_end(emp, acts, Params(min_activites_be=1), 2025)
    assert [(r["nb_eligibles"], r["nb_eligibles_connus"]) for r in got.collect()] == [(1, 1), (1, 1), (1, 1), (1, 1)] + [(2, 2)] * 8
    # Spread over the month ends, a task's activities would take several times the memory.
    assert "explode" not in got._jdf.queryExecution().optimizedPlan().toString()

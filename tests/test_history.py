"""Versions, incidents, sessions, restated benefits and erasure, on rows built here."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perkspark.operators import history as H
from perkspark.operators.erasure import mark_erased
from perkspark.operators.incidents import flow_incidents
from perkspark.operators.params import Params
from perkspark.operators.series import count_sessions, with_series
from perkspark.plans import jobs as J
from perkspark.plans import queries as q
from perkspark.plans.pipeline import Pipeline
from perkspark.schemas import (ACTIVITIES, PIPELINE_RUNS, RAW_RH, RAW_SPORT, ROUTE_CACHE, ROUTES, SUBMISSIONS)
from perkspark.sources.tables import Tables

from conftest import sf

T0 = dt.datetime(2025, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def hr(spark, rows):
    """(raw id, employee number, unit, salary, address, mode), one minute apart."""
    return spark.createDataFrame([(i, e, "A", "B", None, bu, None, salary, "CDI", "25", home, mode, "f.xlsx", at(i))
                                  for i, e, bu, salary, home, mode in rows], RAW_RH)


def test_series_do_not_depend_on_chunks(spark):
    rnd = random.Random(5)
    rows = [(k, i, rnd.choice(["x", "y", None])) for k in ("a", None) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, i int, v string")
    want = {}
    for k in ("a", None):
        n, last = 0, ()
        for key, i, v in rows:
            if key == k:
                n += (v,) != last
                last = (v,)
                want[k, i] = n
    for size in (1, 7, 1000):
        got = with_series(df, ["k"], ["i"], [F.col("v")], F.floor(F.col("i") / size)).collect()
        assert {(r["k"], r["i"]): r["serie"] for r in got} == want


def test_sessions_equal_a_check_of_every_instant(spark):
    rnd = random.Random(6)
    rows = [("ab"[rnd.random() < 0.3], s := rnd.randrange(300), s + rnd.choice([1, 2, 5, 20])) for _ in range(120)]
    df = spark.createDataFrame(rows, "k string, a int, b int")
    want = {}
    for k in "ab":
        held = {t for key, a, b in rows if key == k for t in range(a, b)}
        # Touching intervals share no instant, so a session also begins where an interval starts and none goes on.
        mine = [(a, b) for key, a, b in rows if key == k]
        want[k] = len(mine), sum(1 for t in held if t in {a for a, _ in mine} and not any(a < t < b for a, b in mine))
    for size in (10, 1000):
        got = count_sessions(df, "k", "a", "b", F.floor(F.col("a") / size)).collect()
        assert {r["k"]: (r["nb_intervals"], r["nb_sessions"]) for r in got} == want


def test_history_opens_a_version_for_a_value_that_returns(spark):
    raw = hr(spark, [(1, "7", "Finance", "100", "1 rue X", None), (2, "7.0", " finance ", "100", "1 RUE x", None),
                     (3, "7", "Ventes", "100", "1 rue X", None), (4, "07", "Finance", "100", "1 rue X", None),
                     (5, "7", "Finance", None, "1 rue X", None), (6, "7", "Finance", "nan", "1 rue X", None),
                     (7, None, "Finance", "1", "x", None), (8, "8", None, "5", None, "marche/running")])
    got = sorted(H.employee_history(raw).collect(), key=lambda r: (r["id"], r["version"]))
    assert [(r["id"], r["version"], r["valide_du"], r["valide_au"], r["bu"], r["salaire_brut"], r["actuel"]) for r in got] == [
        ("7", 1, at(1), at(3), " finance ", 100, False), ("7", 2, at(3), at(4), "Ventes", 100, False),
        ("7", 3, at(4), at(5), "Finance", 100, False), ("7", 4, at(5), None, "Finance", None, True),
        ("8", 1, at(8), None, None, 5, True)]


def test_current_versions_equal_the_employees_table(spark):
    d = sf("odd")
    now = q.employee_history(spark, d).where("actuel").select("id", *H.VERSIONED)
    employees = q.build_silver_employees(spark, d).select("id", *H.VERSIONED)
    assert now.exceptAll(employees).isEmpty() and employees.exceptAll(now).isEmpty()


def test_incidents_open_and_close(spark):
    # Made-up log rows.
    rows = [(1, "f", "s", "FAILED", 1, "a"), (2, "f", "s", "RUNNING", 2, None), (3, "f", "s", "FAILED", 3, None),
            (4, "f", "s", "SUCCESS", 4, None), (5, "f", None, "FAILED", 5, "b"), (6, "f", "s", "FAILED", 5, "c"),
            (7, "g", "s", "SUCCESS", 6, None), (8, "f", "s", "FAILED", 5, "d")]
    runs = spark.createDataFrame([(i, "r", f, s, st, at(m), None, None, None, e, None) for i, f, s, st, m, e in rows], PIPELINE_RUNS)
    got = {r["premier_id"]: tuple(r)[1:] for r in flow_incidents(runs).collect()}
    assert got == {1: ("f", "s", at(1), at(3), 2, None, at(4)), 5: ("f", None, at(5), at(5), 1, "b", None),
                   6: ("f", "s", at(5), at(5), 2, "d", None)}
    assert flow_incidents(runs.limit(0)).isEmpty()


def test_overlapping_activities_count_once(spark):
    def acts(employee, spans, first):
        return [(first + i, employee, at(a), None if b is None else at(b), "Judo", None, s, None, "manual", None)
                for i, (a, b, s) in enumerate(spans)]
    rows = acts("touching", [(0, 10, None), (10, 20, None)], 0)
    rows += acts("nested", [(0, 100, None), (10, 20, None), (30, 40, None)], 10) * 2
    rows += acts("instants", [(5, 5, None), (5, 4, None), (6, None, None)], 20)
    rows += acts("durations", [(0, None, 300), (4, None, 60)], 30)
    rows += acts("unknown", [(0, 10, None), (5, 20, None)], 40)
    employees = spark.createDataFrame([("touching",), ("nested",), ("instants",), ("durations",)], "id string")
    got = H.wellbeing_overlap_audit(employees, spark.createDataFrame(rows, ACTIVITIES), Params(min_activites_be=2))
    assert sorted(map(tuple, got.collect())) == [("durations", 2, 1, False), ("instants", 3, 2, True), ("nested", 3, 1, False)]


def test_the_last_month_costs_what_the_benefits_cost_now(spark):
    d = sf("odd")
    t = Tables(spark, d)
    p = Pipeline(spark, d, raw_rh=t.raw_rh.withColumn("inserted_at", F.least("inserted_at", F.lit(dt.datetime(2025, 12, 1)))))
    months = H.bonus_cost_by_month(p.tables.raw_rh, t.gmaps_cache, t.routes, t.strava_activities, p.params, 2025).collect()
    assert len(months) == 12
    assert months[-1]["cout_prime"] == p.gold.agg(F.sum("montant_prime")).first()[0]
    none = H.bonus_cost_by_month(t.raw_rh.limit(0), t.gmaps_cache, t.routes, t.strava_activities, p.params, 2025).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, Decimal("0.00"), 0, 0)] * 12


def test_changed_benefits_name_their_causes(spark):
    schema = "employee_id string, montant_prime decimal(12,2), nb_jours_bienetre int, salaire_brut decimal(12,2), " \
             "mode_deplacement string, distance_bureau_km double, nb_activites_12m int"
    money = Decimal
    before = [("same", money(5), 0, money(100), "v", 1.0, 3), ("gone", money(5), 0, None, None, 1.0, 3),
              ("raise", money(5), 0, money(100), "v", None, 3)]
    after = [("same", money(5), 0, money(200), "w", 2.0, 4), ("new", money(0), 5, None, "v", None, 20),
             ("raise", money(6), 0, money(120), "v", None, 3)]
    got = H.benefit_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "gone": ("absent", 5, None, 0, None, False, False, True, True),
        "new": ("nouveau", None, 0, None, 5, False, True, False, True),
        "raise": ("modifie", 5, 6, 0, 0, True, False, False, False)}


def test_restated_benefits_add_up_and_keep_the_earlier_state(spark, scratch):
    d = sf("odd")
    p = Pipeline(spark, d)
    early = Pipeline(spark, d, raw_rh=p.tables.raw_rh.where("inserted_at < timestamp_ntz'2025-07-01'"),
                     strava_activities=p.activities.limit(0))
    earlier = J.write_benefits(early, f"{scratch}/earlier")
    assert earlier.where("nb_activites_12m > 0").isEmpty()
    changes = J.restate_benefits_job(earlier, p, scratch)
    total = lambda df, c: df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]
    assert total(changes, "prime_apres") - total(changes, "prime_avant") == total(p.gold, "montant_prime") - total(earlier, "montant_prime")
    again = J.restate_benefits_job(spark.read.parquet(f"{scratch}/earlier"), p, scratch)
    assert again.count() == changes.count() > 0


@pytest.fixture()
def people(spark, scratch):
    """Made-up rows of three people; the first two share a home."""
    rows = {
        "raw_rh": hr(spark, [(1, "4242.0", "A", "1", "1 rue X", None), (2, "7", "A", "1", " 1 RUE x ", None),
                             (3, "4242", "A", "1", "2 rue Y", None), (4, None, "A", "1", None, None), (5, "4242", "A", "1", " ", None)]),
        "raw_sport": spark.createDataFrame([(1, " 4242", "Judo", at(0), "f"), (2, None, None, at(0), "f")], RAW_SPORT),
        "strava_activities": spark.createDataFrame(
            [(i, e, at(0), None, "Judo", None, None, None, "manual", None) for i, e in ((1, "4242"), (1, "4242"), (2, "7"))], ACTIVITIES),
        "submissions": spark.createDataFrame(
            [(i, at(0), p) for i, p in enumerate(['{"employee_id": "4242"}', '{"employee_id": 4242}', '{"employee_id": "7"}', "{}",
                                                  '{"employee_id": "4242"', '{"employee_id": null}'])], SUBMISSIONS),
        "gmaps_cache": spark.createDataFrame([(str(i), o, "d", 1.0, 0.0, 0.0, "walking", at(0)) for i, o in
                                              enumerate(["1 rue x", "2 RUE Y ", "", "3 rue Z"])], ROUTE_CACHE),
        "routes": spark.createDataFrame([(o, "d", "walking", 1, 0.0, 0.0) for o in ("2 rue Y", "2 rue Y", "1 rue X", " ")], ROUTES),
    }
    for name, df in rows.items():
        df.write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def test_erasure_spares_shared_homes_and_repeats_nothing(spark, scratch, people):
    got = J.erase_employees_job(spark, people, ("04242",), f"{scratch}/out")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "raw_rh": (5, 3, 2), "raw_sport": (2, 1, 1), "strava_activities": (3, 2, 1), "submissions": (6, 2, 4),
        "gmaps_cache": (4, 1, 3), "routes": (4, 2, 2)}
    run = spark.read.parquet(f"{scratch}/out/pipeline_runs").first()
    left = f"{scratch}/out/tables-{run['run_id']}"
    assert run["nb_lignes"] == 11
    kept = Tables(spark, left).raw_rh.exceptAll(Tables(spark, people).raw_rh)
    assert kept.isEmpty()
    again = J.erase_employees_job(spark, left, ("4242",), f"{scratch}/again")
    assert again.where("nb_effacees > 0 or nb_lignes <> nb_restantes").isEmpty()
    marked = mark_erased({n: getattr(Tables(spark, people), n) for n in ("raw_rh", "raw_sport", "strava_activities", "submissions",
                                                                         "gmaps_cache", "routes")}, [" ", "nan"])
    assert all(df.where("erased").isEmpty() for df in marked.values())

"""Read-only jobs: one function per dataset, each taking ``(spark, data_dir)``.

Every function reads the raw tables of ``data_dir`` (or layers Spark derives from
them) and returns a lazy DataFrame; nothing is collected except the one-row
parameter table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from perkspark.operators import gold as G
from perkspark.operators import history as H
from perkspark.operators import quality as Q
from perkspark.operators import reports as R
from perkspark.operators.incidents import flow_incidents as _incidents
from perkspark.operators.params import load_parameters as _load_parameters
from perkspark.operators.routes import pending_route_lookups as _pending
from perkspark.operators.silver import athlete_roster as _roster
from perkspark.operators.silver import clean_hr_rows as _clean
from perkspark.operators.silver import latest_sport_declaration as _latest
from perkspark.plans.pipeline import RUN_AT, Pipeline
from perkspark.sources.tables import Tables

# Identity and time stamped on quality results of the read-only suite job.
QUALITY_RUN_ID = "00000000-0000-4000-8000-000000000001"


# ---------------------------------------------------------------- silver inputs

def clean_hr_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(Tables(spark, data_dir).raw_rh)


def latest_sport_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(Tables(spark, data_dir).raw_sport)


def athlete_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _roster(t.raw_sport, t.raw_rh)


def load_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_parameters(Tables(spark, data_dir).config)


def build_silver_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).employees


def pending_route_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir, skip_lookups=True)
    return _pending(p.employees, p.tables.gmaps_cache, p.params.adresse_bureau)


# ---------------------------------------------------------------- gold and benefit reports

def trailing_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return G.trailing_activity_counts(p.activities, p.params.fenetre_activites_j)


def compute_benefits_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).gold


def bu_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bu_overview(Pipeline(spark, data_dir).benefits)


def bu_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.coverage_from(Pipeline(spark, data_dir).benefits)


def bonus_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).bonus_detail


def wellbeing_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.wellbeing_detail(Pipeline(spark, data_dir).benefits)


def benefit_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return R.benefit_kpis(p.gold, p.activities)


def band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.band_histogram(Pipeline(spark, data_dir).gold)


def benefit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.benefit_measures(Pipeline(spark, data_dir).bonus_detail)


def bonus_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bonus_diagnosis(Pipeline(spark, data_dir).benefits)


def top_bonuses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_bonuses(Pipeline(spark, data_dir).bonus_detail, k)


def rate_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rate_what_if(Pipeline(spark, data_dir).bonus_detail)


def rate_threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rate_threshold_what_if(Pipeline(spark, data_dir).employees)


def wellbeing_eligibility_by_month(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return G.eligibility_by_month_end(p.employees, p.activities, p.params, year)


# ---------------------------------------------------------------- employees reports

def commute_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.commute_breakdown(Pipeline(spark, data_dir).employees)


def declared_sport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.declared_sport_counts(Pipeline(spark, data_dir).employees)


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.silver_profile(Pipeline(spark, data_dir).employees)


def nearest_eligible(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return R.nearest_eligible(Pipeline(spark, data_dir).employees, k)


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.employee_directory(Pipeline(spark, data_dir).employees)


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return R.raw_profile(t.raw_rh, t.raw_sport)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    p = Pipeline(spark, data_dir)
    t = p.tables

    def one(name, df):
        return df.agg(F.count(F.lit(1)).alias("valeur")).select(F.lit(name).alias("mesure"), "valeur")

    src = G.unique_activities(p.activities, "source")
    acts = src.agg(F.count_if(F.col("source") == "generator").alias("activites_generator"),
                   F.count_if(F.col("source") == "manual").alias("activites_manual"),
                   F.count_if(~F.coalesce(F.col("source").isin("generator", "manual"), F.lit(False)))
                   .alias("activites_autres"))
    acts = acts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("mesure"), F.col(c).alias("valeur"))
        for c in ("activites_generator", "activites_manual", "activites_autres")])))
    parts = [one("raw_rh_lignes", t.raw_rh), one("raw_sport_lignes", t.raw_sport), acts,
             one("salaries", p.employees), one("gold_lignes", p.gold), one("cache_entrees", t.gmaps_cache),
             one("qualite_resultats", t.data_quality_results)]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select("mesure", F.col("valeur").cast("bigint"))


def stage_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir, skip_lookups=True)
    return R.stage_preconditions(p.activities, p.employees, p.tables.raw_rh)


# ---------------------------------------------------------------- changes over time

def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.employee_history(Tables(spark, data_dir).raw_rh)


def bonus_cost_by_month(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    p = Pipeline(spark, data_dir)
    t = p.tables
    return H.bonus_cost_by_month(t.raw_rh, t.gmaps_cache, t.routes, p.activities, p.params, year)


def wellbeing_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir, skip_lookups=True)
    return H.wellbeing_overlap_audit(p.employees, p.activities, p.params)


# ---------------------------------------------------------------- activities

def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).monthly


def activity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.activity_measures(Pipeline(spark, data_dir).monthly)


def measured_sport_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.measured_sport_stats(Tables(spark, data_dir).strava_activities)


def sport_summary(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return R.sport_summary(Tables(spark, data_dir).strava_activities, k)


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.activity_profile(Tables(spark, data_dir).strava_activities)


def frequent_athletes(spark: SparkSession, data_dir: str, year: int = 2025, threshold: int = 15) -> DataFrame:
    return R.frequent_athletes(Tables(spark, data_dir).strava_activities, year, threshold)


def top_athletes(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return R.top_athletes(Tables(spark, data_dir).strava_activities, k)


def recent_activities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return R.recent_activities(p.activities, p.employees, k)


def sample_activities(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    return R.sample_activities(Tables(spark, data_dir).strava_activities, n, seed)


def activity_with_employee(spark: SparkSession, data_dir: str, ids: list | None = None) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return R.activity_with_employee(p.activities, p.employees, ids)


def activity_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.activity_display_labels(Tables(spark, data_dir).strava_activities)


def orphan_activity_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return R.orphan_activity_employees(p.activities, p.employees)


def approx_athletes_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_athletes_per_sport(Tables(spark, data_dir).strava_activities)


def approx_monthly_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_monthly_active_employees(Tables(spark, data_dir).strava_activities)


def duration_quantiles_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duration_quantiles_by_sport(Tables(spark, data_dir).strava_activities)


# ---------------------------------------------------------------- cache, config, runs, quality

def route_cache_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.route_cache_audit(Tables(spark, data_dir).gmaps_cache)


def config_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.config_listing(Tables(spark, data_dir).config)


def recent_runs(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    return R.recent_runs(Tables(spark, data_dir).pipeline_runs, k)


def flow_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incidents(Tables(spark, data_dir).pipeline_runs)


def last_successful_run(spark: SparkSession, data_dir: str, flow: str = "generate_activities") -> DataFrame:
    return R.last_successful_run(Tables(spark, data_dir).pipeline_runs, flow)


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.quality_history(Tables(spark, data_dir).data_quality_results)


def quality_scorecard(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    return R.quality_scorecard(Tables(spark, data_dir).data_quality_results, hours)


def check_employee_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return Q.check_rules(Q.suite_rules("employees"), p.params, employees=p.employees)


def check_activity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return Q.check_rules(Q.suite_rules("strava"), p.params, employees=p.employees, activities=p.activities)


def check_gold_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return Q.check_rules(Q.suite_rules("gold"), p.params, gold=p.gold)


def run_quality_suite(spark: SparkSession, data_dir: str, suite: str = "all", run_id: str = QUALITY_RUN_ID,
                    run_at: dt.datetime = RUN_AT, keep_order: bool = False) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return Q.run_quality_suite(suite, p.params, run_id, run_at, employees=p.employees,
                               activities=p.activities, gold=p.gold, keep_order=keep_order)


def quality_gate(spark: SparkSession, data_dir: str, fail_fast: bool = False) -> DataFrame:
    return Q.quality_gate(run_quality_suite(spark, data_dir, keep_order=True), fail_fast)


def quality_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    rules = [(o, r) for o, r in Q.suite_rules("all") if r.name != "gold_non_vide"]
    return Q.failed_rows(rules, p.params, employees=p.employees, activities=p.activities, gold=p.gold)


def declared_vs_practised_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return R.declared_vs_practised_sport(p.activities, p.employees)

"""Data-quality rules, evaluated with one aggregate per table.

A rule is a value: name, table, column, severity, a scope predicate and a failure
predicate. All predicate rules of one table become ``count_if`` columns of a single
aggregate, so the table is scanned once whatever the number of rules; the result
rows come out of that one row with ``inline``. A NULL predicate is no failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkspark.functions.clean import COMMUTE_CODES
from perkspark.operators.gold import unique_activities
from perkspark.operators.params import Params

BLOCKING, WARNING = "BLOQUANT", "WARNING"


@dataclass(frozen=True)
class Rule:
    name: str
    table: str
    column: str | None
    severity: str
    scope: Callable[[Params], Column] | None = None
    fail: Callable[[Params], Column] | None = None
    key: str | None = None


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def employee_rules() -> list[Rule]:
    mode, km = F.col("mode_deplacement"), F.col("distance_bureau_km")
    return [
        Rule("mode_deplacement_enum", "employees", "mode_deplacement", BLOCKING,
             lambda p: mode.isNotNull(), lambda p: ~mode.isin(COMMUTE_CODES), "id"),
        Rule("id_sans_decimal", "employees", "id", BLOCKING,
             lambda p: F.lit(True), lambda p: F.col("id").contains("."), "id"),
        Rule("eligible_prime_coherence", "employees", "eligible_prime", BLOCKING,
             lambda p: F.col("eligible_prime"),
             lambda p: mode.isin("transports_commun", "vehicule")
             | ((mode == "marche_running") & (km > p.seuil_marche_km))
             | ((mode == "velo_trottinette") & (km > p.seuil_velo_km)), "id"),
        Rule("salaire_plausible", "employees", "salaire_brut", WARNING,
             lambda p: F.col("salaire_brut").isNotNull(),
             lambda p: ~F.col("salaire_brut").between(1, 500000), "id"),
        Rule("anomalie_declaration_marche", "employees", "distance_bureau_km", WARNING,
             lambda p: (mode == "marche_running") & km.isNotNull(),
             lambda p: km > p.seuil_marche_km, "id"),
        Rule("anomalie_declaration_velo", "employees", "distance_bureau_km", WARNING,
             lambda p: (mode == "velo_trottinette") & km.isNotNull(),
             lambda p: km > p.seuil_velo_km, "id"),
    ]


def activity_rules(window_start: dt.datetime, window_end: dt.datetime) -> list[Rule]:
    start = F.lit(window_start).cast("timestamp_ntz")
    end = F.lit(window_end).cast("timestamp_ntz")
    d = F.col("date_debut")
    return [
        Rule("distance_sport_positive", "strava_activities", "distance_m", BLOCKING,
             lambda p: F.col("distance_m").isNotNull(), lambda p: F.col("distance_m") <= 0, "id"),
        Rule("employee_id_fk", "strava_activities", "employee_id", BLOCKING),
        Rule("dates_strava_fenetre_2025", "strava_activities", "date_debut", WARNING,
             lambda p: F.lit(True), lambda p: (d < start) | (d > end), "id"),
    ]


def gold_rules() -> list[Rule]:
    return [
        Rule("gold_non_vide", "avantages_calcules", None, BLOCKING),
        Rule("prime_coherence_gold", "avantages_calcules", "montant_prime", BLOCKING,
             lambda p: F.col("eligible_prime"),
             lambda p: F.col("montant_prime").isNull() | (F.col("montant_prime") <= 0), "employee_id"),
    ]


DEFAULT_WINDOW = (dt.datetime(2025, 1, 1), dt.datetime(2025, 12, 31, 23, 59, 59))


def _detail(total: Column, fails: Column) -> Column:
    return F.concat(fails.cast("string"), F.lit(" échec(s) sur "), total.cast("string"), F.lit(" ligne(s)"))


def _result(rule: Rule, order: int, total: Column, fails: Column) -> Column:
    return F.struct(
        F.lit(order).alias("ordre"), F.lit(rule.name).alias("regle"), F.lit(rule.table).alias("table_cible"),
        F.lit(rule.column).cast("string").alias("colonne"), F.lit(rule.severity).alias("severite"),
        total.cast("bigint").alias("nb_total"), fails.cast("bigint").alias("nb_echecs"),
        (fails == 0).alias("resultat"), _detail(total, fails).alias("detail"))


def evaluate_predicate_rules(df: DataFrame, rules: list[tuple[int, Rule]], params: Params,
                             once_per: str | None = None) -> DataFrame:
    """All predicate rules of one table in one aggregate, one output row per rule.

    Rows equal in ``once_per`` are copies and count once. Only their verdicts are compared, not their values.
    """
    verdicts = []
    for i, (_, r) in enumerate(rules):
        scope = _true(r.scope(params))
        verdicts += [scope.alias(f"t{i}"), (scope & _true(r.fail(params))).alias(f"f{i}")]
    judged = df.select(once_per, *verdicts).distinct() if once_per else df.select(*verdicts)
    one = judged.agg(*[F.count_if(F.col(f"{c}{i}")).alias(f"{c}{i}") for i in range(len(rules)) for c in "tf"])
    return one.select(F.inline(F.array(*[_result(r, o, F.col(f"t{i}"), F.col(f"f{i}"))
                                         for i, (o, r) in enumerate(rules)])))


def foreign_key_result(activities: DataFrame, employees: DataFrame, rule: Rule, order: int) -> DataFrame:
    """Distinct activity employee numbers absent from the employees ids."""
    ids = activities.select("employee_id").distinct()
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("_k")).distinct()
    j = ids.join(known, "employee_id", "left")
    one = j.agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("_k").isNull()).alias("f"))
    return one.select(F.inline(F.array(_result(rule, order, F.col("t"), F.col("f")))))


def non_empty_result(df: DataFrame, rule: Rule, order: int) -> DataFrame:
    one = df.agg(F.count(F.lit(1)).alias("t"))
    return one.select(F.inline(F.array(_result(rule, order, F.col("t"),
                                               F.when(F.col("t") == 0, 1).otherwise(0)))))


SUITES = ("all", "employees", "strava", "gold")


def suite_rules(suite: str, window=DEFAULT_WINDOW) -> list[tuple[int, Rule]]:
    if suite not in SUITES:
        raise ValueError(f"unknown quality suite: {suite!r}")
    groups = {"employees": employee_rules(), "strava": activity_rules(*window), "gold": gold_rules()}
    ordered, pos = [], 0
    for name in ("employees", "strava", "gold"):
        for r in groups[name]:
            pos += 1
            if suite in ("all", name):
                ordered.append((pos, r))
    if not ordered:
        raise ValueError(f"quality suite {suite!r} has no rule")
    return ordered


def evaluate_rules(rules: list[tuple[int, Rule]], params: Params, employees: DataFrame | None = None,
                   activities: DataFrame | None = None, gold: DataFrame | None = None) -> DataFrame:
    """Result rows (with their position ``ordre``) of the given rules."""
    parts = []
    by_table: dict[str, list] = {}
    for o, r in rules:
        by_table.setdefault(r.table, []).append((o, r))
    for table, rs in by_table.items():
        src = {"employees": employees, "strava_activities": activities, "avantages_calcules": gold}[table]
        preds = [(o, r) for o, r in rs if r.scope is not None]
        if preds:
            parts.append(evaluate_predicate_rules(src, preds, params, "id" if table == "strava_activities" else None))
        for o, r in rs:
            if r.name == "employee_id_fk":
                # distinct numbers are the same with or without copies: no dedup needed
                parts.append(foreign_key_result(activities, employees, r, o))
            elif r.name == "gold_non_vide":
                parts.append(non_empty_result(gold, r, o))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RESULT_COLUMNS = ["regle", "table_cible", "colonne", "severite", "nb_total", "nb_echecs", "resultat", "detail"]


def check_rules(rules, params, **tables) -> DataFrame:
    """Result rows of the rules in rule order, without the position column."""
    return evaluate_rules(rules, params, **tables).orderBy("ordre").select(RESULT_COLUMNS)


def run_quality_suite(suite: str, params: Params, run_id: str, run_at: dt.datetime,
                      employees=None, activities=None, gold=None, window=DEFAULT_WINDOW,
                      keep_order: bool = False) -> DataFrame:
    """Results of a suite stamped with one run id, suite name and run time."""
    res = evaluate_rules(suite_rules(suite, window), params, employees=employees,
                         activities=activities, gold=gold)
    cols = (["ordre"] if keep_order else []) + [
        F.lit(run_id).alias("run_id"), F.lit(suite).alias("suite_name"), *RESULT_COLUMNS,
        F.lit(run_at).cast("timestamp_ntz").alias("run_at")]
    return res.orderBy("ordre").select(*cols)


def quality_gate(results: DataFrame, fail_fast: bool = False) -> DataFrame:
    """One verdict row over result rows carrying ``ordre``.

    Fail-fast keeps the rules up to and including the first failed blocking rule.
    """
    failed_block = (F.col("severite") == BLOCKING) & ~F.col("resultat")
    r = results
    if fail_fast:
        first = results.agg(F.min(F.when(failed_block, F.col("ordre"))).alias("_first"))
        r = (results.crossJoin(F.broadcast(first))
             .where(F.col("_first").isNull() | (F.col("ordre") <= F.col("_first"))))
    a = r.agg(F.count(F.lit(1)).alias("nb_regles"),
              F.count_if(F.col("resultat")).alias("nb_ok"),
              F.count_if(_true(failed_block)).alias("nb_bloquants_ko"),
              F.count_if(_true(~F.col("resultat") & ~F.coalesce(F.col("severite") == BLOCKING, F.lit(False))))
              .alias("nb_warnings_ko"))
    return a.select(
        "nb_regles", "nb_ok", "nb_bloquants_ko", "nb_warnings_ko",
        F.when(F.col("nb_bloquants_ko") > 0, "blocked").when(F.col("nb_warnings_ko") > 0, "warnings")
        .otherwise("passed").alias("verdict"),
        (F.col("nb_bloquants_ko") == 0).alias("pipeline_ok"))


def failed_rows(rules, params: Params, employees=None, activities=None, gold=None) -> DataFrame:
    """``(regle, cle)`` of every offending row of the predicate and foreign-key rules."""
    parts = []
    acts = None
    if activities is not None:
        acts = unique_activities(activities, "employee_id", "distance_m", "date_debut")
    for _, r in rules:
        if r.name == "employee_id_fk":
            known = employees.select(F.col("id").alias("employee_id"))
            bad = activities.select("employee_id").distinct().join(known, "employee_id", "left_anti")
            parts.append(bad.select(F.lit(r.name).alias("regle"), F.col("employee_id").alias("cle")))
        elif r.scope is not None:
            src = {"employees": employees, "strava_activities": acts, "avantages_calcules": gold}[r.table]
            bad = src.where(_true(r.scope(params)) & _true(r.fail(params)))
            parts.append(bad.select(F.lit(r.name).alias("regle"), F.col(r.key).cast("string").alias("cle")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def persist_quality_results(results: DataFrame, history_path: str) -> int:
    """Append a suite's results (both counts kept) to the quality history table."""
    from perkspark.sources.layers import write_layer
    cols = ["run_id", "suite_name", "regle", "table_cible", "colonne", "resultat", "severite", "detail",
            "run_at", "nb_total", "nb_echecs"]
    return write_layer(results.select(cols), history_path, mode="append")

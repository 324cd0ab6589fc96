"""Each quality rule on a passing and a failing input, the gate, and the offending rows."""

import datetime as dt
from decimal import Decimal

import pytest

from perkspark.operators import quality as Q
from perkspark.operators.params import Params
from perkspark.schemas import ACTIVITIES, EMPLOYEES, GOLD


def employees(spark, rows):
    out = []
    for emp_id, mode, km, salary, eligible in rows:
        out.append((emp_id, "N", "P", None, "BU", None, salary, "CDI", 25, "1 rue", mode, None, None, None,
                    km, eligible, None))
    return spark.createDataFrame(out, EMPLOYEES)


GOOD = [("1", "marche_running", 3.0, Decimal("30000"), True), ("2", "vehicule", None, Decimal("40000"), False)]


def results(spark, suite, **tables):
    return {r["regle"]: r for r in Q.check_rules(Q.suite_rules(suite), Params(), **tables).collect()}


@pytest.mark.parametrize("bad,rule", [
    (("3", "bateau", None, Decimal("1000"), False), "mode_deplacement_enum"),
    (("4.0", "vehicule", None, Decimal("1000"), False), "id_sans_decimal"),
    (("5", "transports_commun", None, Decimal("1000"), True), "eligible_prime_coherence"),
    (("6", "vehicule", None, Decimal("600000"), False), "salaire_plausible"),
    (("7", "marche_running", 16.0, Decimal("1000"), False), "anomalie_declaration_marche"),
    (("8", "velo_trottinette", 26.0, Decimal("1000"), False), "anomalie_declaration_velo"),
])
def test_employee_rule_fails_on_its_defect(spark, bad, rule):
    good = results(spark, "employees", employees=employees(spark, GOOD))
    assert all(r["resultat"] for r in good.values()) and len(good) == 6
    got = results(spark, "employees", employees=employees(spark, GOOD + [bad]))
    assert got[rule]["nb_echecs"] == 1 and not got[rule]["resultat"]
    assert sum(1 for r in got.values() if not r["resultat"]) == 1


def acts(spark, rows):
    return spark.createDataFrame(
        [(i, e, d, None, "Running", m, 60, None, "generator", None) for i, e, d, m in rows], ACTIVITIES)


def test_activity_rules(spark):
    emp = employees(spark, GOOD)
    d = dt.datetime(2025, 5, 1)
    ok = results(spark, "strava", employees=emp, activities=acts(spark, [(1, "1", d, 1000.0), (2, "2", d, None)]))
    assert all(r["resultat"] for r in ok.values())
    assert ok["distance_sport_positive"]["nb_total"] == 1
    bad_rows = [(1, "1", d, 0.0), (1, "1", d, 0.0), (2, "x", d, None), (3, "x", d, None), (4, "x", d, None),
                (5, "1", dt.datetime(2025, 12, 31, 23, 59, 59, 500000), None),
                (6, "1", dt.datetime(2025, 12, 31, 23, 59, 59), None)]
    bad = results(spark, "strava", employees=emp, activities=acts(spark, bad_rows))
    assert bad["distance_sport_positive"]["nb_echecs"] == 1
    assert (bad["employee_id_fk"]["nb_total"], bad["employee_id_fk"]["nb_echecs"]) == (2, 1)
    assert (bad["dates_strava_fenetre_2025"]["nb_total"], bad["dates_strava_fenetre_2025"]["nb_echecs"]) == (6, 1)


def gold(spark, rows):
    return spark.createDataFrame(
        [(e, m, el, False, 0, 0, dt.date(2026, 1, 1), "v", None) for e, m, el in rows], GOLD)


def test_gold_rules(spark):
    empty = results(spark, "gold", gold=gold(spark, []))
    assert empty["gold_non_vide"]["nb_echecs"] == 1 and empty["prime_coherence_gold"]["resultat"]
    got = results(spark, "gold", gold=gold(spark, [("1", Decimal("10"), True), ("2", Decimal("0"), True),
                                                  ("3", None, True), ("4", Decimal("0"), False)]))
    assert got["gold_non_vide"]["resultat"]
    assert (got["prime_coherence_gold"]["nb_total"], got["prime_coherence_gold"]["nb_echecs"]) == (3, 2)


def test_suite_all_has_eleven_rules_seven_blocking():
    rules = Q.suite_rules("all")
    assert len(rules) == 11
    assert sum(r.severity == Q.BLOCKING for _, r in rules) == 7
    with pytest.raises(ValueError):
        Q.suite_rules("nope")


def test_gate_and_fail_fast(spark):
    rows = [(1, "a", Q.BLOCKING, True), (2, "b", Q.WARNING, False), (3, "c", Q.BLOCKING, False),
            (4, "d", Q.BLOCKING, False), (5, "e", Q.WARNING, False)]
    df = spark.createDataFrame(rows, "ordre int, regle string, severite string, resultat boolean")
    g = Q.quality_gate(df).first()
    assert (g["nb_regles"], g["nb_ok"], g["nb_bloquants_ko"], g["nb_warnings_ko"], g["verdict"], g["pipeline_ok"]) == (
        5, 1, 2, 2, "blocked", False)
    f = Q.quality_gate(df, fail_fast=True).first()
    assert (f["nb_regles"], f["nb_bloquants_ko"], f["nb_warnings_ko"]) == (3, 1, 1)


def test_failed_rows_match_failure_counts(spark):
    emp = employees(spark, GOOD + [("4.0", "bateau", None, Decimal("600000"), True)])
    a = acts(spark, [(1, "1", dt.datetime(2024, 1, 1), -5.0), (2, "zz", dt.datetime(2025, 1, 1), 5.0)])
    g = gold(spark, [("1", Decimal("0"), True)])
    rules = [(o, r) for o, r in Q.suite_rules("all") if r.name != "gold_non_vide"]
    rows = Q.failed_rows(rules, Params(), employees=emp, activities=a, gold=g).collect()
    res = {r["regle"]: r["nb_echecs"] for r in
           Q.check_rules(rules, Params(), employees=emp, activities=a, gold=g).collect()}
    per_rule = {}
    for r in rows:
        per_rule[r["regle"]] = per_rule.get(r["regle"], 0) + 1
    assert {k: v for k, v in res.items() if v} == per_rule

"""Reporting datasets over the silver and gold tables and the activity log.

Every aggregate is a single ``groupBy().agg`` (Spark combines map-side before the
shuffle, so a hot employee or unit costs one partial row per task). Means are
exact decimal sums divided once, then rounded half-up; orderings always end on a
unique column so that results are stable.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkspark.functions import labels as L
from perkspark.functions.clean import is_null_token
from perkspark.functions.numeric import count_true, mean_half_up, ratio_half_up
from perkspark.operators.gold import activities_by_month, unique_activities
from perkspark.operators.joins import salted_left_join
from perkspark.operators.silver import commute_eligible


def _sum_dec(c, out: str = "decimal(22,2)"):
    return F.sum(F.col(c) if isinstance(c, str) else c).cast(out)


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rang`` 1..k (k rows reach one task)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rang", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Reports over "benefits" rows: gold columns plus the employee's columns, one row per
# gold row (see gold.benefit_rows and gold.join_gold_employees).

def bu_overview(benefits: DataFrame) -> DataFrame:
    elig = F.col("eligible_prime")
    return (benefits.groupBy("bu")
            .agg(F.count(F.lit(1)).alias("nb_salaries"),
                 count_true(elig).alias("nb_eligible_prime"),
                 _sum_dec("montant_prime").alias("cout_prime_euros"),
                 count_true(F.col("eligible_jours_be")).alias("nb_eligible_be"),
                 F.sum("nb_jours_bienetre").cast("bigint").alias("total_jours_be"),
                 mean_half_up(F.when(elig, F.col("montant_prime")), 2, "decimal(12,2)").alias("prime_moy_euros"),
                 F.max("params_version").alias("params_version"),
                 F.max("date_calcul").alias("date_calcul"))
            .orderBy(F.desc_nulls_last("cout_prime_euros"), F.asc_nulls_last("bu")))


def bu_coverage(employees: DataFrame, gold: DataFrame) -> DataFrame:
    """Every employee, with or without a gold row, per unit."""
    g = gold.select("employee_id", "eligible_prime", "eligible_jours_be", "montant_prime")
    j = employees.select("id", "bu").join(g, employees["id"] == g["employee_id"], "left")
    return coverage_from(j)


def coverage_from(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("bu")
            .agg(F.count(F.lit(1)).alias("nb_salaries"),
                 count_true(F.col("eligible_prime")).alias("nb_eligible_prime"),
                 _sum_dec("montant_prime").alias("total_primes"),
                 count_true(F.col("eligible_jours_be")).alias("nb_eligible_be"))
            .orderBy(F.asc_nulls_last("bu")))


def bonus_detail(benefits: DataFrame) -> DataFrame:
    return (benefits.select(
        F.col("employee_id").alias("id_salarie"), "nom", "prenom", "bu", "type_contrat", "mode_deplacement",
        L.mode_label("mode_deplacement").alias("mode_label"),
        F.round(F.col("distance_bureau_km").cast("decimal(24,6)"), 2).cast("decimal(12,2)").alias("distance_bureau_km"),
        "salaire_brut", "eligible_prime",
        F.col("montant_prime").alias("montant_prime_euros"), "nb_activites_12m", "eligible_jours_be",
        F.col("nb_jours_bienetre").alias("nb_jours_be"), "params_version")
        .orderBy(F.desc_nulls_last("montant_prime_euros"), F.asc_nulls_last("nom"), "id_salarie"))


def wellbeing_detail(benefits: DataFrame) -> DataFrame:
    return (benefits.select(
        F.col("employee_id").alias("id_salarie"), "nom", "prenom", "bu", "sport_declare", "nb_activites_12m",
        "eligible_jours_be", F.col("nb_jours_bienetre").alias("nb_jours_be"),
        L.band("nb_activites_12m", L.WELLBEING_BANDS).alias("tranche_activite"),
        (F.col("nb_activites_12m") >= 15).alias("depasse_seuil_15"), "params_version")
        .orderBy(F.desc("nb_activites_12m"), "id_salarie"))


def benefit_kpis(gold: DataFrame, activities: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    g = gold.agg(
        n.alias("nb_salaries"),
        count_true(F.col("eligible_prime")).alias("nb_eligible_prime"),
        count_true(F.col("eligible_jours_be")).alias("nb_eligible_be"),
        F.coalesce(_sum_dec("montant_prime"), F.lit(0).cast("decimal(22,2)")).alias("cout_total_primes"),
        F.sum("nb_jours_bienetre").cast("bigint").alias("total_jours_be"),
        mean_half_up("nb_activites_12m", 1, "decimal(10,1)").alias("moy_activites"),
        F.max("nb_activites_12m").alias("max_activites"),
        F.max("params_version").alias("params_version"),
        F.max("date_calcul").alias("date_calcul"))
    acts = activities.agg(F.count_distinct("id").alias("nb_activites_total"))
    pct = lambda c: F.when(F.col("nb_salaries") > 0, F.floor(F.col(c) * 100 / F.col("nb_salaries")).cast("int"))
    return (g.crossJoin(F.broadcast(acts))
            .select("nb_salaries", "nb_eligible_prime", pct("nb_eligible_prime").alias("pct_eligible_prime"),
                    "nb_eligible_be", pct("nb_eligible_be").alias("pct_eligible_be"), "cout_total_primes",
                    "total_jours_be", "moy_activites", "max_activites", "params_version", "date_calcul",
                    "nb_activites_total"))


def band_histogram(gold: DataFrame) -> DataFrame:
    return (gold.groupBy(L.band("nb_activites_12m", L.FIVE_BANDS).alias("tranche"))
            .agg(F.count(F.lit(1)).alias("nb_salaries"))
            .orderBy(F.desc("nb_salaries"), "tranche"))


def benefit_measures(detail: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """The BI measures of bonus_detail rows grouped by ``dims`` (default bu, type_contrat)."""
    dims = dims or ["bu", "type_contrat"]
    elig = F.col("eligible_prime")
    agg = (detail.groupBy(*dims)
           .agg(F.count(F.lit(1)).alias("nb_salaries"),
                count_true(elig).alias("nb_eligible_prime"),
                _sum_dec("montant_prime_euros").alias("cout_total"),
                mean_half_up(F.when(elig, F.col("montant_prime_euros")), 2, "decimal(12,2)").alias("prime_moy_eligibles"),
                mean_half_up("salaire_brut", 2, "decimal(14,2)").alias("salaire_moy"),
                count_true(F.col("eligible_jours_be")).alias("nb_eligible_be"),
                F.sum("nb_jours_be").cast("bigint").alias("total_jours_be"),
                mean_half_up("nb_activites_12m", 1, "decimal(10,1)").alias("moy_activites"),
                F.max("nb_activites_12m").alias("max_activites")))
    return agg.select(
        *dims, "nb_salaries", "nb_eligible_prime",
        (F.col("nb_eligible_prime") / F.col("nb_salaries")).alias("part_eligible_prime"),
        "cout_total", "prime_moy_eligibles", "salaire_moy", "nb_eligible_be",
        (F.col("nb_eligible_be") / F.col("nb_salaries")).alias("part_eligible_be"),
        "total_jours_be", "moy_activites", "max_activites",
        F.round(F.try_divide(F.col("cout_total"), F.col("nb_eligible_prime").cast("decimal(20,0)")), 2)
        .cast("decimal(12,2)").alias("cout_par_eligible"))


def bonus_diagnosis(benefits: DataFrame) -> DataFrame:
    elig = F.col("eligible_prime")
    a = benefits.agg(count_true(elig).alias("nb_eligible"),
                     count_true(elig & F.col("salaire_brut").isNull()).alias("nb_eligible_salaire_null"),
                     count_true(F.col("montant_prime") > 0).alias("nb_prime_positive"),
                     _sum_dec("montant_prime").alias("total_primes"))
    return a.withColumn("diagnostic",
                        F.when(F.col("nb_prime_positive") > 0, "ok")
                        .when(F.col("nb_eligible") == 0, "aucun_eligible")
                        .when(F.col("nb_eligible_salaire_null") == F.col("nb_eligible"), "salaires_null")
                        .otherwise("mixte"))


def top_bonuses(detail: DataFrame, k: int = 10) -> DataFrame:
    e = detail.where(F.col("eligible_prime"))
    r = _ranked(e, [F.desc_nulls_last("montant_prime_euros"), F.asc("id_salarie")], k)
    return r.select("rang", "id_salarie", "nom", "prenom", "bu", "mode_deplacement",
                    "distance_bureau_km", "montant_prime_euros").orderBy("rang")


def rate_grid(spark, rates: list) -> DataFrame:
    return spark.createDataFrame([(Decimal(str(r)),) for r in rates], "taux decimal(4,2)")


def rate_what_if(detail: DataFrame, rates: list | None = None) -> DataFrame:
    """Simulated bonus cost per rate: sum(salary) × rate, no per-row rounding, and its gap."""
    spark = detail.sparkSession
    rates = rates or [Decimal(i) / 100 for i in range(1, 21)]
    e = detail.where(F.col("eligible_prime"))
    tot = e.agg(F.coalesce(F.sum("salaire_brut"), F.lit(0)).cast("decimal(22,2)").alias("s"),
                F.coalesce(F.sum("montant_prime_euros"), F.lit(0)).cast("decimal(22,2)").alias("m"))
    g = rate_grid(spark, rates)
    cost = (F.col("s") * F.col("taux")).cast("decimal(24,4)")
    return (g.crossJoin(F.broadcast(tot))
            .select("taux", cost.alias("cout_simule"),
                    (cost - F.col("m")).cast("decimal(24,4)").alias("ecart"))
            .orderBy("taux"))


def rate_threshold_what_if(employees: DataFrame, rates=None, walk_limits=None, bike_limits=None) -> DataFrame:
    """Eligible headcount and cost for every (rate, walk limit, bike limit) of a grid.

    The grid is a parameter of fixed size, broadcast to every task; each employee
    row meets each grid point once and is aggregated map-side.
    """
    spark = employees.sparkSession
    rates = rates or [Decimal("0.03"), Decimal("0.05"), Decimal("0.07")]
    walk_limits = walk_limits or [10.0, 15.0, 20.0]
    bike_limits = bike_limits or [20.0, 25.0, 30.0]
    grid = spark.createDataFrame(
        [(Decimal(str(r)), float(w), float(b)) for r in rates for w in walk_limits for b in bike_limits],
        "taux decimal(4,2), seuil_marche_km double, seuil_velo_km double")
    e = employees.select("mode_deplacement", "distance_bureau_km", "salaire_brut")
    j = e.crossJoin(F.broadcast(grid))
    elig = F.coalesce(
        ((F.col("mode_deplacement") == "marche_running") & (F.col("distance_bureau_km") <= F.col("seuil_marche_km")))
        | ((F.col("mode_deplacement") == "velo_trottinette") & (F.col("distance_bureau_km") <= F.col("seuil_velo_km"))),
        F.lit(False))
    bonus = F.when(elig, F.round(F.col("salaire_brut") * F.col("taux"), 2))
    return (j.groupBy("taux", "seuil_marche_km", "seuil_velo_km")
            .agg(F.count_if(elig).alias("nb_eligible"),
                 F.coalesce(F.sum(bonus), F.lit(0)).cast("decimal(22,2)").alias("cout_total"))
            .orderBy("taux", "seuil_marche_km", "seuil_velo_km"))


# ---------------------------------------------------------------- employees

def commute_breakdown(employees: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Per commute mode (or any ``dims``, e.g. mode and eligibility): headcount, eligible, unknown salaries."""
    dims = dims or ["mode_deplacement"]
    return (employees.groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("nb_salaries"),
                 count_true(F.col("eligible_prime")).alias("nb_eligible_prime"),
                 F.count_if(F.col("salaire_brut").isNull()).alias("nb_salaire_null"),
                 mean_half_up("distance_bureau_km", 2, "decimal(12,2)").alias("distance_moy_km"))
            .orderBy(F.desc("nb_salaries"), *[F.asc_nulls_last(d) for d in dims]))


def declared_sport_counts(employees: DataFrame) -> DataFrame:
    return (employees.where(F.col("sport_declare").isNotNull())
            .groupBy("sport_declare").agg(F.count(F.lit(1)).alias("nb_salaries"))
            .orderBy(F.desc("nb_salaries"), "sport_declare"))


def silver_profile(employees: DataFrame) -> DataFrame:
    d, s = F.col("distance_bureau_km").cast("decimal(24,6)"), F.col("salaire_brut")
    return employees.agg(
        F.count(F.lit(1)).alias("nb_salaries"),
        F.count("sport_declare").alias("nb_avec_sport"),
        F.count("distance_bureau_km").alias("nb_avec_distance"),
        count_true(F.col("eligible_prime")).alias("nb_eligible_prime"),
        F.count_if(s.isNull()).alias("nb_salaire_null"),
        mean_half_up("distance_bureau_km", 1, "decimal(10,1)").alias("distance_moy_km"),
        F.round(F.min(d), 1).cast("decimal(10,1)").alias("distance_min_km"),
        F.round(F.max(d), 1).cast("decimal(10,1)").alias("distance_max_km"),
        mean_half_up("salaire_brut", 2, "decimal(14,2)").alias("salaire_moy"),
        F.min(s).cast("decimal(12,2)").alias("salaire_min"),
        F.max(s).cast("decimal(12,2)").alias("salaire_max"))


def nearest_eligible(employees: DataFrame, k: int = 5) -> DataFrame:
    e = employees.where(F.col("eligible_prime"))
    r = _ranked(e, [F.asc_nulls_last("distance_bureau_km"), F.asc("id")], k)
    return r.select("rang", "id", "nom", "prenom", "mode_deplacement", "distance_bureau_km").orderBy("rang")


def employee_directory(employees: DataFrame) -> DataFrame:
    return (employees.select("id", "nom", "prenom", "bu", "sport_declare")
            .orderBy(F.asc_nulls_last("nom"), F.asc_nulls_last("prenom"), F.asc_nulls_last("id")))


def raw_profile(raw_rh: DataFrame, raw_sport: DataFrame) -> DataFrame:
    """Row counts, filled counts per column, and raw mode and sport frequencies."""
    parts = []
    for name, df in (("raw_rh", raw_rh), ("raw_sport", raw_sport)):
        cols = [c for c in df.columns if c != "id"]
        filled = [F.count_if(F.col(c).isNotNull() if dict(df.dtypes)[c] != "string" else ~is_null_token(c))
                  .alias(c) for c in cols]
        a = df.agg(F.count(F.lit(1)).alias("_rows"), *filled)
        stack = F.inline(F.array(
            F.struct(F.lit("rows").alias("kind"), F.lit(name).alias("valeur"), F.col("_rows").alias("n")),
            *[F.struct(F.lit("filled").alias("kind"), F.lit(f"{name}.{c}").alias("valeur"),
                       F.col(c).alias("n")) for c in cols]))
        parts.append(a.select(stack))
    modes = (raw_rh.groupBy(F.col("mode_deplacement").alias("valeur")).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("mode").alias("kind"), "valeur", "n"))
    sports = (raw_sport.groupBy(F.col("pratique_sport").alias("valeur")).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("sport").alias("kind"), "valeur", "n"))
    out = parts[0]
    for p in parts[1:] + [modes, sports]:
        out = out.unionByName(p)
    return out.select("kind", "valeur", F.col("n").cast("bigint").alias("n"))


# ---------------------------------------------------------------- activities

def monthly_activity(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee, sport, month and source: counts, mean and total km, mean minutes.

    Aggregated before the join with the names, so the join sees one row per group.
    """
    acts = activities_by_month(activities, "sport_type", "source", "distance_m", "duree_s")
    return monthly_from_groups(monthly_groups(acts), employees)


def monthly_groups(acts: DataFrame) -> DataFrame:
    """Additive per-group sums (count, km sums, duration sums) of deduplicated activities.

    The month is their column ``mois`` or, without one, that of their start.
    """
    km = F.col("distance_m").cast("decimal(24,4)")
    month = F.col("mois") if "mois" in acts.columns else L.month_start("date_debut").alias("mois")
    return (acts.groupBy("employee_id", "sport_type", month, "source")
            .agg(F.count(F.lit(1)).alias("nb_activites"),
                 F.sum(km).alias("sum_m"), F.count(km).alias("n_m"),
                 F.sum(F.col("duree_s").cast("bigint")).alias("sum_s"), F.count("duree_s").alias("n_s")))


def monthly_from_groups(groups: DataFrame, employees: DataFrame) -> DataFrame:
    e = employees.select(F.col("id").alias("_eid"), "nom", "prenom", "bu")
    j = groups.join(e, groups["employee_id"] == e["_eid"], "left")
    return (j.select(
        F.col("employee_id").alias("id_salarie"), "nom", "prenom", "bu",
        F.col("sport_type").alias("sport"), "mois",
        F.year("mois").alias("annee"), F.month("mois").alias("num_mois"),
        L.month_label("mois").alias("label_mois"), "source",
        F.col("nb_activites").cast("bigint").alias("nb_activites"),
        ratio_half_up("sum_m", "n_m", 2, "decimal(12,2)", scale=4, divisor=1000).alias("distance_moy_km"),
        ratio_half_up(F.col("sum_s").cast("decimal(28,0)"), "n_s", 1, "decimal(12,1)", scale=0, divisor=60).alias("duree_moy_min"),
        F.round(F.col("sum_m") / F.lit(1000), 2).cast("decimal(14,2)").alias("distance_tot_km"))
        .orderBy("mois", "sport", "id_salarie", F.asc_nulls_last("source")))


def activity_measures(monthly: DataFrame, dims: list | None = None) -> DataFrame:
    """Roll the monthly dataset up by ``dims`` (default sport and quarter label ``trimestre``)."""
    n = F.col("nb_activites")
    dims = dims or ["sport", L.quarter_label("mois").alias("trimestre")]
    return (monthly.groupBy(*dims)
            .agg(F.sum(n).cast("bigint").alias("nb_activites"),
                 F.sum(F.when(F.col("source") == "generator", n)).cast("bigint").alias("nb_generees"),
                 F.sum(F.when(F.col("source") == "manual", n)).cast("bigint").alias("nb_manuelles"),
                 F.sum("distance_tot_km").cast("decimal(22,2)").alias("distance_tot_km"),
                 mean_half_up("distance_moy_km", 2, "decimal(12,2)").alias("distance_moy_km")))


def measured_sport_stats(activities: DataFrame) -> DataFrame:
    measured = activities.where(F.col("distance_m").isNotNull())
    acts = unique_activities(measured, "sport_type", "employee_id", "distance_m", "duree_s")
    return (acts.groupBy("sport_type")
            .agg(F.count(F.lit(1)).alias("nb_activites"),
                 F.count_distinct("employee_id").alias("nb_athletes"),
                 mean_half_up("distance_m", 2, "decimal(12,2)", scale=4, divisor=1000).alias("distance_moy_km"),
                 mean_half_up("duree_s", 1, "decimal(12,1)", scale=0, divisor=60).alias("duree_moy_min"))
            .orderBy(F.desc("nb_activites"), "sport_type"))


def sport_summary(activities: DataFrame, k: int | None = None) -> DataFrame:
    acts = unique_activities(activities, "sport_type", "distance_m", "duree_s")
    out = (acts.groupBy("sport_type")
           .agg(F.count(F.lit(1)).alias("nb_activites"),
                mean_half_up("duree_s", 1, "decimal(12,1)", scale=0, divisor=60).alias("duree_moy_min"),
                mean_half_up("distance_m", 2, "decimal(12,2)", scale=4, divisor=1000).alias("distance_moy_km"))
           .orderBy(F.desc("nb_activites"), "sport_type"))
    return out.limit(k) if k else out


def activity_profile(activities: DataFrame) -> DataFrame:
    return activities.agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.count_distinct("id").alias("nb_activites"),
        F.count_distinct("employee_id").alias("nb_athletes"),
        F.count_distinct("sport_type").alias("nb_sports"),
        F.min("date_debut").alias("premiere"),
        F.max("date_debut").alias("derniere"))


def frequent_athletes(activities: DataFrame, year: int = 2025, threshold: int = 15) -> DataFrame:
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    in_year = activities.where((F.col("date_debut") >= F.lit(start).cast("timestamp_ntz"))
                               & (F.col("date_debut") < F.lit(end).cast("timestamp_ntz")))
    per = (in_year.groupBy("employee_id").agg(F.count_distinct("id").alias("n")))
    return per.agg(F.count_if(F.col("n") > threshold).alias("nb_athletes")).select(
        F.lit(year).cast("int").alias("annee"), "nb_athletes")


def top_athletes(activities: DataFrame, k: int = 15) -> DataFrame:
    per = (unique_activities(activities, "employee_id")
           .groupBy("employee_id").agg(F.count(F.lit(1)).alias("nb_activites")))
    return (_ranked(per, [F.desc("nb_activites"), F.asc("employee_id")], k)
            .select("rang", "employee_id", "nb_activites").orderBy("rang"))


def top_k_distinct(df: DataFrame, order: list, k: int, key: str = "id") -> DataFrame:
    """The first ``k`` distinct ``key`` values by ``order`` when rows sharing a key are copies.

    Copies sort next to each other, so the first ``n`` rows hold at most ``n``
    distinct keys: take ``n = k`` rows (a map-side top-k, no full shuffle) and
    double ``n`` until they hold ``k`` keys or the table is exhausted. Each round
    is one small job; copies are rare, so one round is the usual case.
    """
    n = max(k, 1)
    while True:
        cand = df.orderBy(*order).limit(n)
        got = cand.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")).first()
        if got["keys"] >= k or got["rows"] < n:
            break
        n *= 2
    return cand.dropDuplicates([key]).orderBy(*order).limit(k)


def recent_activities(activities: DataFrame, employees: DataFrame, k: int = 10) -> DataFrame:
    cols = ["id", "employee_id", "sport_type", "date_debut", "distance_m", "duree_s", "source", "created_at"]
    order = [F.desc_nulls_last("created_at"), F.desc("id")]
    top = top_k_distinct(activities.select(*cols), order, k)
    e = employees.select(F.col("id").alias("_eid"), "nom", "prenom")
    return (top.join(e, top["employee_id"] == e["_eid"], "left")
            .select("id", "employee_id", "nom", "prenom", "sport_type", "date_debut", "distance_m",
                    "duree_s", "source", "created_at")
            .orderBy(*order))


def sample_activities(activities: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` distinct activities drawn without replacement, ranked by a seeded hash of the id.

    The hash depends on the id and the seed only, so the draw ignores partitioning;
    every id is equally likely to rank among the first ``n``.
    """
    keyed = activities.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("id")))
    return top_k_distinct(keyed, [F.col("_draw"), F.col("id")], n).select(activities.columns)


def activity_with_employee(activities: DataFrame, employees: DataFrame, ids: list | None = None) -> DataFrame:
    acts = activities
    if ids is not None:
        acts = acts.where(F.col("id").isin(list(ids)))
    acts = acts.dropDuplicates(["id"])
    e = employees.select(F.col("id").alias("_eid"), "nom", "prenom", "bu")
    return (salted_left_join(acts, "employee_id", "id", e, "_eid")
            .select(*activities.columns, "nom", "prenom", "bu"))


def activity_display_labels(activities: DataFrame) -> DataFrame:
    acts = unique_activities(activities, "distance_m", "duree_s")
    return acts.select("id", L.distance_label("distance_m").alias("distance_label"),
                       L.duration_label("duree_s").alias("duration_label"),
                       L.feed_distance("distance_m").alias("feed_distance"),
                       L.feed_duration("duree_s").alias("feed_duration"))


def orphan_activity_employees(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Activity employee numbers unknown to the employees table (exact text).

    Aggregated per number first; the anti-join then sees one row per number.
    """
    per = (unique_activities(activities, "employee_id", "date_debut")
           .groupBy("employee_id")
           .agg(F.count(F.lit(1)).alias("nb_activites"), F.min("date_debut").alias("premiere"),
                F.max("date_debut").alias("derniere")))
    known = employees.select(F.col("id").alias("employee_id"))
    return (per.join(known, "employee_id", "left_anti")
            .orderBy(F.desc("nb_activites"), "employee_id"))


def stage_preconditions(activities: DataFrame, employees: DataFrame, raw_rh: DataFrame,
                        min_activities: int = 100, min_employees: int = 100, min_raw: int = 10) -> DataFrame:
    a = activities.agg(F.count_distinct("id").alias("nb_activites"))
    e = employees.agg(F.count(F.lit(1)).alias("nb_salaries"))
    r = raw_rh.agg(F.count(F.lit(1)).alias("nb_raw_rh"))
    return (a.crossJoin(e).crossJoin(r)
            .withColumn("ok", (F.col("nb_activites") >= min_activities)
                        & (F.col("nb_salaries") >= min_employees) & (F.col("nb_raw_rh") >= min_raw)))


def approx_athletes_per_sport(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact activity counts and a HyperLogLog++ estimate of distinct athletes per sport."""
    acts = unique_activities(activities, "sport_type", "employee_id")
    return (acts.groupBy("sport_type")
            .agg(F.count(F.lit(1)).alias("nb_activites"),
                 F.approx_count_distinct("employee_id", rsd).cast("double").alias("nb_athletes_estime"))
            .orderBy("sport_type"))


def approx_monthly_active_employees(activities: DataFrame, rsd: float = 0.01) -> DataFrame:
    acts = unique_activities(activities, "employee_id", "date_debut")
    return (acts.groupBy(L.month_start("date_debut").alias("mois"))
            .agg(F.count(F.lit(1)).alias("nb_activites"),
                 F.approx_count_distinct("employee_id", rsd).cast("double").alias("actifs_estime"))
            .orderBy("mois"))


def duration_quantiles_by_sport(activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per sport (rank error about 1 / accuracy)."""
    acts = unique_activities(activities, "sport_type", "duree_s")
    q = F.percentile_approx("duree_s", [0.5, 0.9, 0.99], accuracy)
    return (acts.groupBy("sport_type")
            .agg(F.count("duree_s").alias("n"), q.alias("q"))
            .select("sport_type", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))
            .orderBy("sport_type"))


# ---------------------------------------------------------------- cache, config, runs, quality history

def route_cache_audit(cache: DataFrame) -> DataFrame:
    return (cache.groupBy("mode_transport").agg(F.count(F.lit(1)).alias("nb_entrees"))
            .withColumn("ok", F.coalesce(F.col("mode_transport").isin("walking", "bicycling"), F.lit(False)))
            .orderBy(F.desc("nb_entrees"), F.asc_nulls_last("mode_transport")))


def config_listing(config: DataFrame) -> DataFrame:
    return config.select(F.col("cle").alias("parametre"), "valeur", "description",
                         F.col("updated_at").alias("mis_a_jour")).orderBy("parametre")


def recent_runs(runs: DataFrame, k: int = 200) -> DataFrame:
    return (runs.orderBy(F.desc("debut"), F.desc("id")).limit(k)
            .select("id", F.col("flow_name").alias("flow"), "etape", "statut", "debut", "fin",
                    "duree_ms", "nb_lignes", "erreur"))


def last_successful_run(runs: DataFrame, flow: str = "generate_activities") -> DataFrame:
    last = (runs.where((F.col("flow_name") == flow) & (F.col("statut") == "SUCCESS"))
            .orderBy(F.desc("debut"), F.desc("id")).limit(1))
    meta = F.col("metadata")
    return last.select(
        "id", "run_id", "etape", "debut", "fin", "nb_lignes",
        F.get_json_object(meta, "$.seed").try_cast("bigint").alias("seed"),
        F.coalesce(F.get_json_object(meta, "$.nb_athletes").try_cast("bigint"), F.lit(0).cast("bigint"))
        .alias("nb_athletes"),
        F.coalesce(F.get_json_object(meta, "$.dry_run").try_cast("boolean"), F.lit(False)).alias("dry_run"))


def quality_history(results: DataFrame) -> DataFrame:
    latest = results.agg(F.max("run_at").alias("_max"))
    j = results.crossJoin(F.broadcast(latest))
    return (j.select(
        "run_id", F.col("run_at").alias("date_run"), F.col("suite_name").alias("suite"), "regle",
        "table_cible", "colonne", "severite", F.col("resultat").alias("resultat_ok"),
        F.when(F.col("resultat"), "OK").when(F.col("severite") == "BLOQUANT", "BLOQUANT")
        .otherwise("WARNING").alias("statut"),
        "detail", (F.col("run_at") == F.col("_max")).alias("dernier_run"))
        .orderBy(F.desc("date_run"), F.desc_nulls_last("severite"), "regle", "run_id"))


def quality_scorecard(results: DataFrame, hours: int = 24, as_of: dt.datetime | None = None) -> DataFrame:
    latest = results.agg(F.max("run_at").alias("_max"))
    j = results.crossJoin(F.broadcast(latest))
    ref = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.col("_max")
    last = F.col("run_at") == F.col("_max")
    recent = (F.col("run_at") >= ref - F.make_dt_interval(F.lit(0), F.lit(hours))) & (F.col("run_at") <= ref)
    a = j.agg(F.count_distinct(F.when(last, F.col("regle"))).alias("nb_regles"),
              count_true(last & F.col("resultat")).alias("nb_ok"),
              count_true(last & (F.col("severite") == "BLOQUANT") & ~F.col("resultat")).alias("nb_bloquants_ko"),
              count_true(recent).alias("nb_total_recent"),
              count_true(recent & F.col("resultat")).alias("nb_ok_recent"))
    return a.select("nb_regles", "nb_ok",
                    F.when(F.col("nb_regles") > 0, F.col("nb_ok") / F.col("nb_regles")).alias("part_ok"),
                    "nb_bloquants_ko", "nb_total_recent", "nb_ok_recent")


def declared_vs_practised_sport(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Each employee's declared sport next to the sport they log most (spelling corrected).

    Per employee and corrected sport the distinct activities are counted (combined
    map-side, so a hot account costs one row per sport and task); the most logged
    sport wins, ties broken by name. ``concordant`` is NULL when either side is missing.
    """
    from perkspark.functions.clean import normalize_sport
    from perkspark.operators.silver import latest_per_key
    per = (activities.select("id", "employee_id", normalize_sport("sport_type").alias("sport"))
           .groupBy("employee_id", "sport").agg(F.count_distinct("id").alias("n")))
    w = Window.partitionBy("employee_id").orderBy(F.desc("n"), F.asc_nulls_last("sport"))
    top = (per.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
           .select(F.col("employee_id").alias("_eid"), F.col("sport").alias("sport_principal"),
                   F.col("n").alias("nb_activites_sport")))
    totals = per.groupBy(F.col("employee_id").alias("_tid")).agg(F.sum("n").cast("bigint").alias("nb_activites"))
    e = employees.select("id", "nom", "prenom", "bu", "sport_declare")
    j = (e.join(top, e["id"] == top["_eid"], "left").join(totals, F.col("id") == F.col("_tid"), "left"))
    return (j.select("id", "nom", "prenom", "bu", "sport_declare", "sport_principal",
                     F.coalesce("nb_activites_sport", F.lit(0)).cast("bigint").alias("nb_activites_sport"),
                     F.coalesce("nb_activites", F.lit(0)).cast("bigint").alias("nb_activites"),
                     (F.col("sport_declare") == F.col("sport_principal")).alias("concordant"))
            .orderBy("id"))

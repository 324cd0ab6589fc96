"""How employees and their benefits changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkspark.functions.clean import strip
from perkspark.operators.gold import bonus_amount, counts_at, month_ends, unique_activities
from perkspark.operators.params import Params
from perkspark.operators.routes import attach_distances
from perkspark.operators.series import count_sessions, with_next_start, with_series
from perkspark.operators.silver import clean_hr_rows, commute_eligible

VERSIONED = ["bu", "salaire_brut", "type_contrat", "adresse_domicile", "mode_deplacement"]
#: HR rows of one employee that one task puts in order, at most.
CHUNK_ROWS = 100_000


def employee_history(raw_rh: DataFrame) -> DataFrame:
    """Each employee's versions of unit, salary, contract, address and commute mode, with their validity.

    Consecutive HR rows that agree form one version; white space around a text and its case don't matter. A value
    that returns after a change opens a new version. Rows without an employee number drop out.
    """
    rows = clean_hr_rows(raw_rh, "inserted_at").where("id is not null").select("id", "raw_id", "inserted_at", *VERSIONED)
    same = [F.col(c) if c in ("salaire_brut", "mode_deplacement") else F.lower(strip(c)) for c in VERSIONED]
    numbered = with_series(rows, ["id"], ["raw_id"], same, F.floor(F.col("raw_id") / CHUNK_ROWS))
    versions = numbered.groupBy("id", "serie").agg(F.min_by("inserted_at", "raw_id").alias("valide_du"),
                                                   F.max_by(F.struct(*VERSIONED), "raw_id").alias("last"))
    dated = with_next_start(versions.withColumn("opens", F.struct("valide_du")), ["id"], "opens", "next")
    return dated.select("id", F.col("serie").cast("int").alias("version"), "valide_du", F.col("next.valide_du").alias("valide_au"),
                        *[F.col(f"last.{c}").alias(c) for c in VERSIONED], F.col("next").isNull().alias("actuel"))


def _known_at(raw_rh: DataFrame, ends: list[dt.datetime]) -> DataFrame:
    """(id, first, last, salary, address, mode): the latest HR row known in months ``first`` to ``last``, from one scan."""
    months = F.array(*[F.lit(e).cast("timestamp_ntz") for e in ends])
    cols = ["salaire_brut", "adresse_domicile", "mode_deplacement"]
    rows = (clean_hr_rows(raw_rh, "inserted_at").where("id is not null")
            .withColumn("month", 13 - F.size(F.filter(months, lambda e: F.col("inserted_at") <= e))).where("month <= 12")
            .groupBy("id", "month").agg(F.max("raw_id").alias("raw_id"), F.max_by(F.struct(*cols), "raw_id").alias("row")))
    # At most one row per month is left of an employee from here on.
    so_far = Window.partitionBy("id").orderBy("month")
    return (rows.withColumn("newest", F.max("raw_id").over(so_far)).where("raw_id = newest")
            .withColumn("last", F.coalesce(F.lead("month").over(so_far) - 1, F.lit(12)))
            .select("id", F.col("month").alias("first"), "last", "row.*"))


def bonus_cost_by_month(raw_rh: DataFrame, cache: DataFrame, routes: DataFrame, activities: DataFrame, params: Params,
                        year: int) -> DataFrame:
    """Commute-bonus cost and wellbeing days at each month end of ``year``, always twelve rows.

    Salary, address and commute mode are those known at the time; activities count whenever they arrived.
    """
    ends = month_ends(year)
    # The distance is looked up once for each state of an employee, not once a month.
    states = attach_distances(_known_at(raw_rh, ends), cache, routes, params.adresse_bureau)
    states = states.withColumn("eligible_prime", commute_eligible("mode_deplacement", "distance_bureau_km",
                                                                  params.seuil_marche_km, params.seuil_velo_km))
    every = lambda first, last: F.explode(F.sequence(F.col(first).cast("int"), F.col(last).cast("int"))).alias("month")
    costs = (states.select("eligible_prime", bonus_amount(params).alias("prime"), every("first", "last"))
             .groupBy("month").agg(F.count("*").alias("nb_salaries"), F.count_if("eligible_prime").alias("nb_eligible_prime"),
                                   F.sum("prime").alias("cout_prime")))
    since = states.groupBy("id").agg(F.min("first").alias("since"))
    enough = (_monthly_counts(activities, ends, params.fenetre_activites_j)
              .where(F.col("n") >= params.min_activites_be)
              .join(since, F.col("employee_id") == F.col("id")).where("month >= since")
              .groupBy("month").agg(F.count("*").alias("nb_be")))
    grid = raw_rh.sparkSession.createDataFrame([(i + 1, e.date().replace(day=1)) for i, e in enumerate(ends)], "month int, mois date")
    # Without a least number of activities, every employee has enough.
    n_be = F.col("nb_be") if params.min_activites_be > 0 else F.col("nb_salaries")
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (grid.join(costs, "month", "left").join(enough, "month", "left")
            .select("mois", whole(F.col("nb_salaries")).alias("nb_salaries"), whole(F.col("nb_eligible_prime")).alias("nb_eligible_prime"),
                    F.coalesce("cout_prime", F.lit(0)).cast("decimal(22,2)").alias("cout_prime"), whole(n_be).alias("nb_eligible_be"),
                    (whole(n_be) * params.nb_jours_bienetre).cast("bigint").alias("jours_be"))
            .orderBy("mois"))


def _monthly_counts(activities: DataFrame, ends: list[dt.datetime], window_days: int) -> DataFrame:
    """(employee_id, month, n): activities in the window that ends with each month."""
    counts = F.array(*[F.struct(F.lit(i + 1).alias("month"), F.col(f"n{i}").alias("n")) for i in range(len(ends))])
    return counts_at(activities, ends, window_days).select("employee_id", F.inline(counts)).where("n is not null")


def wellbeing_overlap_audit(employees: DataFrame, activities: DataFrame, params: Params) -> DataFrame:
    """Employees with wellbeing days whose activities overlap in time, and whether they qualify when overlaps count once.

    An activity without an end lasts its duration; one without either, or that ends before it starts, is a single instant.
    Activities that only touch don't overlap.
    """
    newest = activities.agg(F.max("date_debut").alias("newest"))
    recent = (activities.crossJoin(F.broadcast(newest))
              .where(F.col("date_debut") >= F.col("newest") - F.make_dt_interval(F.lit(params.fenetre_activites_j))))
    end = F.coalesce("date_fin", F.col("date_debut") + F.make_dt_interval(secs="duree_s"))
    instant = F.col("date_debut") + F.expr("interval 1 microsecond")
    lasting = (unique_activities(recent, "employee_id", "date_debut", "date_fin", "duree_s")
               .withColumn("fin", F.greatest(end, instant)))
    counts = count_sessions(lasting, "employee_id", "date_debut", "fin", F.trunc("date_debut", "month"))
    least = params.min_activites_be
    return (counts.where((F.col("nb_sessions") < F.col("nb_intervals")) & (F.col("nb_intervals") >= least))
            .join(employees.select(F.col("id").alias("employee_id")), "employee_id", "left_semi")
            .select("employee_id", F.col("nb_intervals").alias("nb_activites"), F.col("nb_sessions").alias("nb_seances"),
                    (F.col("nb_sessions") >= least).alias("reste_eligible")))


STATE = ["employee_id", "montant_prime", "nb_jours_bienetre", "salaire_brut", "mode_deplacement", "distance_bureau_km",
         "nb_activites_12m"]


def benefit_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Employees whose bonus or wellbeing days differ between two states of the benefits, and what moved.

    Both states have the columns ``STATE``, one row per employee. Values of an employee who is missing on one side are NULL.
    """
    side = lambda df, name: df.select("employee_id", F.struct(*STATE[1:]).alias(name))
    both = side(before, "b").join(side(after, "a"), "employee_id", "full")
    moved = lambda c: ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    one_sided = F.col("b").isNull() | F.col("a").isNull()
    return (both.where(one_sided | moved("montant_prime") | moved("nb_jours_bienetre"))
            .select("employee_id",
                    F.when(F.col("b").isNull(), "nouveau").when(F.col("a").isNull(), "absent").otherwise("modifie").alias("situation"),
                    F.col("b.montant_prime").alias("prime_avant"), F.col("a.montant_prime").alias("prime_apres"),
                    F.col("b.nb_jours_bienetre").alias("jours_avant"), F.col("a.nb_jours_bienetre").alias("jours_apres"),
                    moved("salaire_brut").alias("salaire_change"), moved("mode_deplacement").alias("mode_change"),
                    moved("distance_bureau_km").alias("distance_change"), moved("nb_activites_12m").alias("activites_change")))

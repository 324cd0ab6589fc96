"""Gold layer: trailing activity counts and each employee's benefits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkspark.functions.labels import month_start
from perkspark.operators.params import Params
from perkspark.schemas import GOLD


def unique_activities(activities: DataFrame, *cols: str) -> DataFrame:
    """One row per activity id with the given columns.

    Rows sharing an id are delivered copies, equal in every column. Selecting the columns first keeps
    the shuffle narrow, and comparing whole rows needs hash aggregates only, no sort.
    """
    keep = ["id"] + [c for c in cols if c != "id"]
    return activities.select(*keep).distinct()


#: Least number of parts that ``activities_by_month`` deals activities into; a task holds one part's groups in memory.
PARTS = 256


def activities_by_month(activities: DataFrame, *cols: str) -> DataFrame:
    """One row per activity id with its employee, the month of its start (``mois``) and the given columns.

    All activities of an employee's month are in one task, so groups within it need no further shuffle and
    a task holds groups of its own employees only.
    """
    rows = activities.select("id", "employee_id", month_start("date_debut").alias("mois"), *cols)
    # A given number of parts isn't merged into fewer, larger ones.
    parts = max(PARTS, int(activities.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(parts, "employee_id", "mois").distinct()


def with_anchor(activities: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """Add ``date_ref``: the explicit anchor, or the greatest ``date_debut`` of all rows.

    The greatest start is a one-row aggregate joined back by broadcast (its size is
    one row by construction).
    """
    if anchor is not None:
        return activities.withColumn("date_ref", F.lit(anchor).cast("timestamp_ntz"))
    ref = activities.agg(F.max("date_debut").alias("date_ref"))
    return activities.crossJoin(F.broadcast(ref))


def in_window(window_days: int) -> F.Column:
    """Start at or after the anchor minus the window, to the microsecond."""
    return F.col("date_debut") >= F.col("date_ref") - F.make_dt_interval(F.lit(window_days))


def trailing_activity_counts(activities: DataFrame, window_days: int,
                             anchor: dt.datetime | None = None) -> DataFrame:
    """Per employee_id (exact text) with at least one activity in the window: the count.

    Copies of an activity share its start, so the anchor is taken over the raw rows
    and the window filter runs before the distinct-id count (a hash aggregate on
    (employee, id), combined map-side).
    """
    acts = with_anchor(activities.select("id", "employee_id", "date_debut"), anchor)
    return (acts.where(in_window(window_days))
            .groupBy("employee_id")
            .agg(F.count_distinct("id").alias("nb_activites_12m"), F.max("date_ref").alias("date_ref")))


def bonus_amount(params: Params) -> F.Column:
    """The commute bonus of an employee row: the rate of the salary, rounded half-up; 0 if not eligible or without salary."""
    rate = F.lit(params.taux_prime).cast("decimal(6,4)")
    bonus = F.when(F.col("eligible_prime") & F.col("salaire_brut").isNotNull(), F.round(F.col("salaire_brut") * rate, 2))
    return bonus.otherwise(F.lit(0)).cast("decimal(12,2)")


BENEFIT_COLUMNS = ["montant_prime", "eligible_jours_be", "nb_activites_12m", "nb_jours_bienetre", "date_calcul",
                   "params_version", "created_at"]


def benefit_rows(employees: DataFrame, activities: DataFrame, params: Params, run_date: dt.date,
                 created_at: dt.datetime, anchor: dt.datetime | None = None,
                 counts: DataFrame | None = None) -> DataFrame:
    """Every employee column plus its gold columns, in one join with the activity counts.

    Reports that need both the benefit and the employee read this frame, so the
    employees table is built and joined once per plan.
    """
    if counts is None:
        counts = trailing_activity_counts(activities, params.fenetre_activites_j, anchor)
    counts = counts.select(F.col("employee_id").alias("_eid"), F.col("nb_activites_12m").alias("_n"))
    j = employees.join(counts, employees["id"] == counts["_eid"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    be = n >= F.lit(params.min_activites_be)
    return j.select(
        *employees.columns,
        F.col("id").alias("employee_id"),
        bonus_amount(params).alias("montant_prime"),
        be.alias("eligible_jours_be"),
        n.alias("nb_activites_12m"),
        F.when(be, F.lit(params.nb_jours_bienetre)).otherwise(F.lit(0)).cast("int").alias("nb_jours_bienetre"),
        F.lit(run_date).cast("date").alias("date_calcul"),
        F.lit(params.params_version).alias("params_version"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"))


def gold_columns(benefits: DataFrame) -> DataFrame:
    return benefits.select([F.col(f.name).cast(f.dataType) for f in GOLD.fields])


def compute_benefits(employees: DataFrame, activities: DataFrame, params: Params,
                     run_date: dt.date, created_at: dt.datetime,
                     anchor: dt.datetime | None = None, counts: DataFrame | None = None) -> DataFrame:
    """One gold row per employee: commute bonus and wellbeing days.

    The activity counts are aggregated before the join, so the join sees one row per
    employee on both sides; activities of unknown employees add nothing.
    ``counts`` may hold precomputed ``(employee_id, nb_activites_12m)``.
    """
    emp = employees.select("id", "salaire_brut", "eligible_prime")
    return gold_columns(benefit_rows(emp, activities, params, run_date, created_at, anchor, counts))


def join_gold_employees(gold: DataFrame, employees: DataFrame) -> DataFrame:
    """Stored gold rows with their employee's columns (the gold eligibility wins)."""
    e = employees.drop("eligible_prime")
    return gold.join(e, gold["employee_id"] == e["id"], "inner")


def month_ends(year: int) -> list[dt.datetime]:
    """The last microsecond of each month."""
    return [dt.datetime(year + m // 12, m % 12 + 1, 1) - dt.timedelta(microseconds=1) for m in range(1, 13)]


def counts_at(activities: DataFrame, ends: list[dt.datetime], window_days: int) -> DataFrame:
    """(employee_id, n0, k0, n1, k1, ...): per end, the activities in the window up to it, and how many had arrived.

    Both are NULL where the window holds none. Activities are counted by the range of ends that they belong to,
    so no row is copied for each end; an employee has few such ranges a month, however many activities.
    """
    time = lambda t: F.lit(t).cast("timestamp_ntz")
    since = [e - dt.timedelta(days=window_days) for e in ends]
    place = lambda tests: sum((t.cast("int") for t in tests), F.lit(0))
    start, arrival = F.col("date_debut"), F.col("created_at")
    ranges = {"first": place(start > time(e) for e in ends), "last": place(start >= time(s) for s in since) - 1,
              "known": F.coalesce(place(arrival > time(e) for e in ends), F.lit(len(ends)))}
    # copies of an activity share every column, so the filter runs before the dedup
    rows = activities.where((start <= time(ends[-1])) & (start >= time(since[0]))).withColumns(ranges)
    groups = (activities_by_month(rows, *ranges).groupBy("employee_id", "mois", *ranges).agg(F.count("*").alias("n"))
              .where("first <= last").repartition("employee_id"))
    held = lambda i, n: F.sum(F.when((F.col("first") <= i) & (F.col("last") >= i), n))
    known = lambda i: F.when(F.col("known") <= i, F.col("n")).otherwise(0)
    return groups.groupBy("employee_id").agg(*[c for i in range(len(ends)) for c in (
        held(i, F.col("n")).alias(f"n{i}"), held(i, known(i)).alias(f"k{i}"))])


def eligibility_by_month_end(employees: DataFrame, activities: DataFrame, params: Params,
                             year: int) -> DataFrame:
    """Wellbeing eligibility replayed at each month end of ``year``, always twelve rows.

    ``nb_eligibles_connus`` only counts what had arrived by that month end.
    """
    ends = month_ends(year)
    emp_ids = employees.select(F.col("id").alias("employee_id"))
    per_emp = counts_at(activities, ends, params.fenetre_activites_j).join(emp_ids, "employee_id", "left_semi")
    enough = per_emp.agg(*[F.count_if(F.col(f"{c}{i}") >= params.min_activites_be).alias(f"{c}{i}")
                           for i in range(12) for c in "nk"])
    months = F.array(*[F.struct(F.lit(e.date().replace(day=1)).alias("mois"), F.col(f"n{i}").alias("nb_eligibles"),
                                F.col(f"k{i}").alias("nb_eligibles_connus")) for i, e in enumerate(ends)])
    return (enough.select(F.inline(months))
            .withColumn("jours_be", (F.col("nb_eligibles") * params.nb_jours_bienetre).cast("bigint"))
            .orderBy("mois"))

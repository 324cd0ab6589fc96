"""Silver layer: cleaned HR rows, latest sport declarations and the employees table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkspark.functions import clean as C
from perkspark.functions.memo import column_memo
from perkspark.operators.params import Params
from perkspark.operators.routes import attach_distances
from perkspark.schemas import EMPLOYEE_COLUMNS, EMPLOYEES

HR_TEXT_COLUMNS = ["nom", "prenom", "bu", "type_contrat", "adresse_domicile", "source_file"]


def clean_hr_rows(raw_rh: DataFrame, *kept_as_is: str) -> DataFrame:
    """Every raw HR row normalised: number, dates, salary, leave days, commute mode.

    Null tokens become NULL in every column; the other text columns stay as given, and so do further columns
    named in ``kept_as_is``.
    Cells are trimmed once in a first projection and normalised from that column.
    """
    parsed = ["id_salarie", "date_naissance", "date_embauche", "salaire_brut", "nb_jours_cp", "mode_deplacement"]
    t = raw_rh.select(F.col("id").alias("raw_id"), *HR_TEXT_COLUMNS, *kept_as_is,
                      *[C.stripped_or_null(c).alias(f"_t_{c}") for c in parsed + HR_TEXT_COLUMNS])
    kept = {c: F.when(F.col(f"_t_{c}").isNotNull(), F.col(c)) for c in HR_TEXT_COLUMNS}
    return t.select(
        "raw_id",
        C.id_from_text("_t_id_salarie").alias("id"),
        kept["nom"].alias("nom"),
        kept["prenom"].alias("prenom"),
        C.date_from_text("_t_date_naissance").alias("date_naissance"),
        kept["bu"].alias("bu"),
        C.date_from_text("_t_date_embauche").alias("date_embauche"),
        C.amount_from_text("_t_salaire_brut").alias("salaire_brut"),
        kept["type_contrat"].alias("type_contrat"),
        C.day_count_from_text("_t_nb_jours_cp").alias("nb_jours_cp"),
        kept["adresse_domicile"].alias("adresse_domicile"),
        C.commute_mode_from_text("_t_mode_deplacement").alias("mode_deplacement"),
        kept["source_file"].alias("source_file"),
        *kept_as_is,
    )


def _declarations(raw_sport: DataFrame) -> DataFrame:
    """Non-blank declarations with the cleaned employee number (trimmed once)."""
    t = raw_sport.select("id", "pratique_sport", C.stripped_or_null("id_salarie").alias("_t_id"),
                         C.stripped_or_null("pratique_sport").alias("_t_sport"))
    return (t.where(F.col("_t_sport").isNotNull())
            .select(C.id_from_text("_t_id").alias("emp_id"), F.col("id").alias("raw_id"), "pratique_sport",
                    "_t_sport")
            .where(F.col("emp_id").isNotNull()))


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the highest ``order_col`` per ``key``.

    Planned as a window top-1; Spark applies the group limit before the shuffle,
    so a key holding many rows sends one row per map task.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_sport_declaration(raw_sport: DataFrame) -> DataFrame:
    """Each employee's latest non-blank declaration and its corrected spelling.

    Blank answers are dropped before ranking, so a later blank never erases a sport.
    """
    decl = _declarations(raw_sport).withColumnRenamed("emp_id", "id")
    return (latest_per_key(decl, "id", "raw_id")
            .select("id", "raw_id", "pratique_sport", C.sport_from_text("_t_sport").alias("sport_declare")))


def athlete_roster(raw_sport: DataFrame, raw_rh: DataFrame) -> DataFrame:
    """Every non-blank declaration with the names of every HR row of that employee.

    No deduplication: the generator's input, one roster row per pair.
    """
    decl = _declarations(raw_sport).select(F.col("emp_id").alias("id_salarie"),
                                           C.strip("pratique_sport").alias("sport_type"),
                                           F.col("raw_id").alias("sport_row_id"))
    hr = (raw_rh.select(C.stripped_or_null("id_salarie").alias("_t"), "nom", "prenom", F.col("id").alias("rh_row_id"))
          .select(C.id_from_text("_t").alias("rh_id"), "nom", "prenom", "rh_row_id")
          .where(F.col("rh_id").isNotNull()))
    return (decl.join(hr, decl["id_salarie"] == hr["rh_id"], "left")
            .select("id_salarie", "nom", "prenom", "sport_type", "sport_row_id", "rh_row_id"))


@column_memo
def commute_eligible(mode, km, walk_limit, bike_limit):
    """Walk within the walk limit or bike within the bike limit; NULL gives false."""
    mode = F.col(mode) if isinstance(mode, str) else mode
    km = F.col(km) if isinstance(km, str) else km
    return F.coalesce(
        ((mode == "marche_running") & (km <= F.lit(walk_limit)))
        | ((mode == "velo_trottinette") & (km <= F.lit(bike_limit))),
        F.lit(False))


def build_employees(raw_rh: DataFrame, raw_sport: DataFrame, cache: DataFrame,
                    routes: DataFrame | None, params: Params, run_at: dt.datetime,
                    skip_lookups: bool = False) -> DataFrame:
    """The employees table: one row per cleaned id, latest HR row, sport and distance.

    ``skip_lookups`` leaves every distance and coordinate NULL.
    """
    hr = latest_per_key(clean_hr_rows(raw_rh).where(F.col("id").isNotNull()), "id", "raw_id")
    sport = latest_sport_declaration(raw_sport).select("id", "sport_declare")
    emp = hr.drop("raw_id", "source_file").join(sport, "id", "left")
    if skip_lookups:
        emp = emp.withColumns({"coords_lat": F.lit(None).cast("double"),
                               "coords_lng": F.lit(None).cast("double"),
                               "distance_bureau_km": F.lit(None).cast("double")})
    else:
        emp = attach_distances(emp, cache, routes, params.adresse_bureau)
    emp = emp.withColumns({
        "eligible_prime": commute_eligible("mode_deplacement", "distance_bureau_km",
                                           params.seuil_marche_km, params.seuil_velo_km),
        "updated_at": F.lit(run_at).cast("timestamp_ntz"),
    })
    return emp.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in EMPLOYEES.fields])


def merge_employees(target: DataFrame, source: DataFrame, merged_at: dt.datetime) -> DataFrame:
    """Upsert by id: source rows replace target rows wholesale (updated_at = merge time),
    new ids are inserted, ids only in the target are kept unchanged.

    An anti-join plus a union: one shuffle on id, no full outer join.
    """
    kept = target.join(source.select("id"), "id", "left_anti")
    fresh = source.withColumn("updated_at", F.lit(merged_at).cast("timestamp_ntz"))
    return kept.select(EMPLOYEE_COLUMNS).unionByName(fresh.select(EMPLOYEE_COLUMNS))


def merge_counts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Inserted and updated ids of a merge, as one row."""
    t = target.select("id").withColumn("_t", F.lit(1))
    s = source.select("id").distinct()
    j = s.join(t, "id", "left")
    return j.agg(F.count_if(F.col("_t").isNull()).alias("nb_inserted"),
                 F.count_if(F.col("_t").isNotNull()).alias("nb_updated"))

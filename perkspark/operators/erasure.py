"""Erasing people from every stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkspark.functions.clean import normalize_id, strip
from perkspark.operators.submissions import with_posted_employee

#: The tables that name people, and the column that does (``_posted`` is read from a post's payload).
BY_EMPLOYEE = {"raw_rh": "id_salarie", "raw_sport": "id_salarie", "strava_activities": "employee_id", "submissions": "_posted"}
BY_ADDRESS = {"gmaps_cache": "adresse_origine", "routes": "origin"}


def cleaned_numbers(spark: SparkSession, employee_ids: list[str]) -> list[str]:
    """The requested employee numbers in the form that cleaned tables use; blank ones drop out."""
    asked = spark.createDataFrame([(i,) for i in employee_ids], "asked string").select(normalize_id("asked").alias("id"))
    return sorted({r["id"] for r in asked.collect() if r["id"] is not None})


def _address(name: str) -> Column:
    return F.lower(strip(name))


def mark_erased(tables: dict[str, DataFrame], employee_ids: list[str]) -> dict[str, DataFrame]:
    """Each table with ``erased``, true for the rows that belong to one of the people.

    Route rows go with a home address that only erased people have; an address that someone else shares stays.
    """
    ids = cleaned_numbers(tables["raw_rh"].sparkSession, employee_ids)
    posts = {"submissions": with_posted_employee(tables["submissions"], "_posted")}
    out = {}
    for name, column in BY_EMPLOYEE.items():
        erased = F.coalesce(normalize_id(column).isin(ids), F.lit(False)).alias("erased")
        out[name] = posts.get(name, tables[name]).select(*tables[name].columns, erased)
    homes = out["raw_rh"].select(_address("adresse_domicile").alias("_home"), "erased").where("_home <> ''")
    gone = (homes.where("erased").select("_home").distinct()
            .join(homes.where("not erased").select("_home"), "_home", "left_anti").withColumn("_gone", F.lit(True)))
    for name, column in BY_ADDRESS.items():
        t = tables[name]
        out[name] = (t.withColumn("_home", _address(column)).join(gone, "_home", "left")
                     .select(*t.columns, F.col("_gone").isNotNull().alias("erased")))
    return out

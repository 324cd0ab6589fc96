"""Incidents of the data flows, read from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkspark.operators.series import with_next_start, with_series


def flow_incidents(runs: DataFrame) -> DataFrame:
    """One row per incident: an unbroken series of failures of one flow step, ended by its next success.

    Runs that neither succeeded nor failed don't count. Steps without a name are one step of their flow.
    The error is that of the latest failure, even where it is NULL; ``retabli`` is NULL while the incident is open.
    """
    ended = (runs.where(F.col("statut").isin("SUCCESS", "FAILED"))
             .select("id", F.col("flow_name").alias("flow"), "etape", "statut", "debut", "erreur"))
    keys = ["flow", "etape"]
    numbered = with_series(ended, keys, ["debut", "id"], [F.col("statut")], F.to_date("debut"))
    place = F.struct("debut", "id")
    series = numbered.groupBy(*keys, "serie").agg(
        F.first("statut").alias("statut"), F.min(place).alias("first"), F.max("debut").alias("dernier_echec"),
        F.count("*").alias("nb_echecs"), F.max_by(F.struct("erreur"), place).alias("last"))
    series = series.select("*", F.col("first.debut").alias("premier_echec"))
    return (with_next_start(series, keys, "premier_echec", "retabli").where("statut = 'FAILED'")
            .select(F.col("first.id").alias("premier_id"), "flow", "etape", "premier_echec", "dernier_echec", "nb_echecs",
                    F.col("last.erreur").alias("derniere_erreur"), "retabli"))

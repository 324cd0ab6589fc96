"""Business parameters: typed view of the key/value config table, and its updates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkspark.functions.clean import strip

# name -> (Spark type, default). Defaults of the service's parameters.
PARAMETERS = {
    "taux_prime": ("decimal(6,4)", "0.05"),
    "seuil_marche_km": ("double", "15.0"),
    "seuil_velo_km": ("double", "25.0"),
    "min_activites_be": ("int", "15"),
    "nb_jours_bienetre": ("int", "5"),
    "fenetre_activites_j": ("int", "365"),
    "params_version": ("string", "v1.0"),
    "adresse_bureau": ("string", None),
}

# Rows seeded into an empty config table: key, value, description.
DEFAULT_CONFIG_ROWS = [
    ("taux_prime", "0.05", "Taux de la prime (part du salaire brut)"),
    ("seuil_marche_km", "15.0", "Distance maximale à pied ou en courant"),
    ("seuil_velo_km", "25.0", "Distance maximale à vélo ou trottinette"),
    ("min_activites_be", "15", "Activités minimales pour les journées bien-être"),
    ("nb_jours_bienetre", "5", "Journées bien-être accordées"),
    ("fenetre_activites_j", "365", "Fenêtre de comptage des activités (jours)"),
    ("params_version", "v1.0_taux5pct", "Version des paramètres"),
    ("adresse_bureau", "", "Adresse du site"),
]


@dataclass(frozen=True)
class Params:
    taux_prime: Decimal = Decimal("0.05")
    seuil_marche_km: float = 15.0
    seuil_velo_km: float = 25.0
    min_activites_be: int = 15
    nb_jours_bienetre: int = 5
    fenetre_activites_j: int = 365
    params_version: str = "v1.0"
    adresse_bureau: str | None = None

    def with_(self, **kw) -> "Params":
        return replace(self, **kw)


def load_parameters(config: DataFrame, version_override: str | None = None) -> DataFrame:
    """One row of typed parameters; a missing key or unreadable value gives its default."""
    value = strip("valeur")
    cols = []
    for name, (typ, default) in PARAMETERS.items():
        raw = F.max(F.when(F.col("cle") == name, value))
        if typ == "string":
            got = F.when(raw != "", raw)
        else:
            got = F.when(raw.rlike(r"^[+-]?[0-9]+([.][0-9]+)?$"), raw.try_cast(typ))
        dflt = F.lit(default).cast(typ) if default is not None else F.lit(None).cast(typ)
        if name == "params_version" and version_override is not None:
            cols.append(F.lit(version_override).alias(name))
        else:
            cols.append(F.coalesce(got, dflt).alias(name))
    return config.agg(*cols)


def collect_params(params_row: DataFrame) -> Params:
    """Bring the one-row parameter table to the driver as a ``Params`` value."""
    rows = params_row.take(2)
    if len(rows) != 1:
        raise ValueError("the parameter table must hold exactly one row")
    return Params(**rows[0].asDict())


def read_params(config: DataFrame, version_override: str | None = None) -> Params:
    return collect_params(load_parameters(config, version_override))


def apply_config_updates(config: DataFrame, updates: DataFrame, at: dt.datetime,
                         seed_only: bool = False) -> DataFrame:
    """Upsert ``updates(cle, valeur[, description])`` into the config rows.

    Update mode: a key in both takes the new value and ``updated_at = at`` and keeps
    its description; a new key is added with its description (NULL when not given).
    Seed mode (``seed_only``): present keys are left as they are, only missing keys are
    added. Keys are compared exactly. The result must be written to a new location.
    """
    if "description" not in updates.columns:
        updates = updates.withColumn("description", F.lit(None).cast("string"))
    u = updates.select(F.col("cle").alias("u_cle"), F.col("valeur").alias("u_valeur"),
                       F.col("description").alias("u_description"))
    j = config.join(u, config["cle"] == u["u_cle"], "full_outer")
    ts = F.lit(at).cast("timestamp_ntz")
    present = F.col("cle").isNotNull()
    in_updates = F.col("u_cle").isNotNull()
    if seed_only:
        return j.select(
            F.coalesce("cle", "u_cle").alias("cle"),
            F.when(present, F.col("valeur")).otherwise(F.col("u_valeur")).alias("valeur"),
            F.when(present, F.col("description")).otherwise(F.col("u_description")).alias("description"),
            F.when(present, F.col("updated_at")).otherwise(ts).alias("updated_at"))
    return j.select(
        F.coalesce("cle", "u_cle").alias("cle"),
        F.when(in_updates, F.col("u_valeur")).otherwise(F.col("valeur")).alias("valeur"),
        F.when(present, F.col("description")).otherwise(F.col("u_description")).alias("description"),
        F.when(in_updates, ts).otherwise(F.col("updated_at")).alias("updated_at"))


def default_config_rows(spark) -> DataFrame:
    return spark.createDataFrame(DEFAULT_CONFIG_ROWS, "cle string, valeur string, description string")

"""Fixed schemas of the raw, silver and gold tables.

Raw tables are read with these schemas, never inferred, so that a file with a
missing or retyped column fails at the scan rather than deep in a job.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_RH = _schema(
    ("id", L), ("id_salarie", S), ("nom", S), ("prenom", S), ("date_naissance", S), ("bu", S),
    ("date_embauche", S), ("salaire_brut", S), ("type_contrat", S), ("nb_jours_cp", S),
    ("adresse_domicile", S), ("mode_deplacement", S), ("source_file", S), ("inserted_at", TS))

RAW_SPORT = _schema(
    ("id", L), ("id_salarie", S), ("pratique_sport", S), ("inserted_at", TS), ("source_file", S))

ACTIVITIES = _schema(
    ("id", L), ("employee_id", S), ("date_debut", TS), ("date_fin", TS), ("sport_type", S),
    ("distance_m", D), ("duree_s", I), ("commentaire", S), ("source", S), ("created_at", TS))

SUBMISSIONS = _schema(("id", L), ("created_at", TS), ("payload", S))

ROUTE_CACHE = _schema(
    ("adresse_hash", S), ("adresse_origine", S), ("adresse_dest", S), ("distance_km", D),
    ("lat_origine", D), ("lng_origine", D), ("mode_transport", S), ("cached_at", TS))

ROUTES = _schema(
    ("origin", S), ("destination", S), ("mode", S), ("distance_m", L), ("lat", D), ("lng", D))

CONFIG = _schema(("cle", S), ("valeur", S), ("description", S), ("updated_at", TS))

PIPELINE_RUNS = _schema(
    ("id", L), ("run_id", S), ("flow_name", S), ("etape", S), ("statut", S), ("debut", TS),
    ("fin", TS), ("duree_ms", I), ("nb_lignes", I), ("erreur", S), ("metadata", S))

QUALITY_RESULTS = _schema(
    ("run_id", S), ("suite_name", S), ("regle", S), ("table_cible", S), ("colonne", S),
    ("resultat", B), ("severite", S), ("detail", S), ("run_at", TS), ("nb_total", L),
    ("nb_echecs", L))

EMPLOYEES = _schema(
    ("id", S), ("nom", S), ("prenom", S), ("date_naissance", DATE), ("bu", S),
    ("date_embauche", DATE), ("salaire_brut", MONEY), ("type_contrat", S), ("nb_jours_cp", I),
    ("adresse_domicile", S), ("mode_deplacement", S), ("sport_declare", S), ("coords_lat", D),
    ("coords_lng", D), ("distance_bureau_km", D), ("eligible_prime", B), ("updated_at", TS))

GOLD = _schema(
    ("employee_id", S), ("montant_prime", MONEY), ("eligible_prime", B), ("eligible_jours_be", B),
    ("nb_activites_12m", I), ("nb_jours_bienetre", I), ("date_calcul", DATE),
    ("params_version", S), ("created_at", TS))

QUALITY_RULE_RESULT = _schema(
    ("regle", S), ("table_cible", S), ("colonne", S), ("severite", S), ("nb_total", L),
    ("nb_echecs", L), ("resultat", B), ("detail", S))

RAW_TABLES = {
    "raw_rh": RAW_RH,
    "raw_sport": RAW_SPORT,
    "strava_activities": ACTIVITIES,
    "submissions": SUBMISSIONS,
    "gmaps_cache": ROUTE_CACHE,
    "routes": ROUTES,
    "config": CONFIG,
    "pipeline_runs": PIPELINE_RUNS,
    "data_quality_results": QUALITY_RESULTS,
}

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEES.fields]
GOLD_COLUMNS = [f.name for f in GOLD.fields]
ACTIVITY_COLUMNS = [f.name for f in ACTIVITIES.fields]

"""DuckDB statements that state what the datasets return, for testing the Spark jobs.

Each constant is one statement over views named like the raw tables. DuckDB
divides decimals as doubles, so exact means are rounded half-up with integer
arithmetic: ``sign(a) * ((2|a| + b) // 2b)`` is ``a / b`` rounded half away from zero.
"""


def _rhu(a: str, b: str) -> str:
    """``a / b`` (integers, ``b > 0``) rounded half away from zero, as an integer."""
    return f"(sign({a}) * ((2 * abs({a}) + ({b})) // (2 * ({b}))))"


# White space as Unicode defines it (DuckDB's \\s alone is ASCII only).
_WS = "[\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _tok(x: str) -> str:
    """NULL for null tokens, else the trimmed text."""
    t = _trim(x)
    return f"(CASE WHEN {x} IS NULL OR lower({t}) IN ('', 'nan', 'none', 'nat') THEN NULL ELSE {t} END)"


def _raw_tok(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {x} IS NULL OR lower({t}) IN ('', 'nan', 'none', 'nat') THEN NULL ELSE {x} END)"


_NUM = "'[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?'"


def _id(x: str) -> str:
    t = _tok(x)
    return (f"(CASE WHEN regexp_full_match({t}, {_NUM}) "
            f"THEN coalesce(CAST(TRY_CAST(trunc(CAST({t} AS DOUBLE)) AS BIGINT) AS VARCHAR), {t}) ELSE {t} END)")


def _date(x: str) -> str:
    t = _tok(x)
    n = f"CAST({t} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({t}, {_NUM}) THEN "
            f"(CASE WHEN {n} > 1000 AND {n} < 100000 THEN CAST(DATE '1899-12-30' + CAST(floor({n}) AS INTEGER) AS DATE) END) "
            f"ELSE CAST(coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d'), "
            f"try_strptime({t}, '%d/%m/%Y'), try_strptime({t}, '%m/%d/%Y')) AS DATE) END)")


def _amount(x: str) -> str:
    t = _tok(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(round(CAST({t} AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END)")


def _mode(x: str) -> str:
    t = f"lower({_tok(x)})"
    return (f"(CASE {t} WHEN 'marche/running' THEN 'marche_running' WHEN 'marche/runing' THEN 'marche_running' "
            f"WHEN 'vélo/trottinette/autres' THEN 'velo_trottinette' WHEN 'velo/trottinette/autres' THEN 'velo_trottinette' "
            f"WHEN 'transports en commun' THEN 'transports_commun' "
            f"WHEN 'véhicule thermique/électrique' THEN 'vehicule' WHEN 'vehicule thermique/electrique' THEN 'vehicule' END)")


def _sport(x: str) -> str:
    t = _tok(x)
    return (f"(CASE WHEN lower({t}) IN ('runing', 'running') THEN 'Running' "
            f"ELSE upper({t}[1]) || lower({t}[2:]) END)")


PARAMS_CTE = f"""
cfg AS (SELECT cle, {_trim('valeur')} AS v FROM config),
params AS (SELECT
  coalesce(TRY_CAST(max(CASE WHEN cle = 'taux_prime' THEN v END) AS DECIMAL(6,4)), 0.05::DECIMAL(6,4)) AS taux_prime,
  coalesce(TRY_CAST(max(CASE WHEN cle = 'seuil_marche_km' THEN v END) AS DOUBLE), 15.0) AS seuil_marche_km,
  coalesce(TRY_CAST(max(CASE WHEN cle = 'seuil_velo_km' THEN v END) AS DOUBLE), 25.0) AS seuil_velo_km,
  coalesce(TRY_CAST(max(CASE WHEN cle = 'min_activites_be' THEN v END) AS INTEGER), 15) AS min_activites_be,
  coalesce(TRY_CAST(max(CASE WHEN cle = 'nb_jours_bienetre' THEN v END) AS INTEGER), 5) AS nb_jours_bienetre,
  coalesce(TRY_CAST(max(CASE WHEN cle = 'fenetre_activites_j' THEN v END) AS INTEGER), 365) AS fenetre_activites_j,
  coalesce(nullif(max(CASE WHEN cle = 'params_version' THEN v END), ''), 'v1.0') AS params_version,
  nullif(max(CASE WHEN cle = 'adresse_bureau' THEN v END), '') AS adresse_bureau
FROM cfg)"""

CLEAN_HR_SELECT = f"""SELECT id AS raw_id, {_id('id_salarie')} AS id, {_raw_tok('nom')} AS nom,
  {_raw_tok('prenom')} AS prenom, {_date('date_naissance')} AS date_naissance, {_raw_tok('bu')} AS bu,
  {_date('date_embauche')} AS date_embauche, {_amount('salaire_brut')} AS salaire_brut,
  {_raw_tok('type_contrat')} AS type_contrat,
  TRY_CAST(split_part({_tok('nb_jours_cp')}, '.', 1) AS INTEGER) AS nb_jours_cp,
  {_raw_tok('adresse_domicile')} AS adresse_domicile, {_mode('mode_deplacement')} AS mode_deplacement,
  {_raw_tok('source_file')} AS source_file
FROM raw_rh"""

LATEST_SPORT_SELECT = f"""SELECT id, raw_id, pratique_sport, {_sport('pratique_sport')} AS sport_declare FROM (
  SELECT {_id('id_salarie')} AS id, id AS raw_id, pratique_sport,
         row_number() OVER (PARTITION BY {_id('id_salarie')} ORDER BY id DESC) AS rn
  FROM raw_sport WHERE {_tok('pratique_sport')} IS NOT NULL AND {_id('id_salarie')} IS NOT NULL) s
WHERE rn = 1"""

EMPLOYEES_CTE = PARAMS_CTE + f""",
hr AS (SELECT * FROM ({CLEAN_HR_SELECT}) c WHERE id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY raw_id DESC) = 1),
sport AS ({LATEST_SPORT_SELECT}),
trips AS (SELECT hr.id, sha256(lower({_trim('hr.adresse_domicile')}) || '|' || lower({_trim('p.adresse_bureau')}) || '|' ||
            CASE hr.mode_deplacement WHEN 'marche_running' THEN 'walking' ELSE 'bicycling' END) AS k
          FROM hr, params p
          WHERE hr.mode_deplacement IN ('marche_running', 'velo_trottinette')
            AND hr.adresse_domicile IS NOT NULL AND {_trim('hr.adresse_domicile')} <> ''
            AND p.adresse_bureau IS NOT NULL),
answers AS (SELECT k, distance_m, lat, lng FROM (
            SELECT sha256(lower({_trim('origin')}) || '|' || lower({_trim('destination')}) || '|' || mode) AS k,
                   distance_m, lat, lng,
                   row_number() OVER (PARTITION BY sha256(lower({_trim('origin')}) || '|' || lower({_trim('destination')}) || '|' || mode)
                                      ORDER BY origin, destination, distance_m, lat, lng) AS rn
            FROM routes) r WHERE rn = 1),
dist AS (SELECT t.id,
           CASE WHEN c.adresse_hash IS NOT NULL THEN c.distance_km
                ELSE CAST({_rhu("a.distance_m", "10")} / 100.0 AS DOUBLE) END AS km,
           CASE WHEN c.adresse_hash IS NOT NULL THEN c.lat_origine ELSE a.lat END AS lat,
           CASE WHEN c.adresse_hash IS NOT NULL THEN c.lng_origine ELSE a.lng END AS lng
         FROM trips t LEFT JOIN gmaps_cache c ON c.adresse_hash = t.k LEFT JOIN answers a ON a.k = t.k),
employees AS (SELECT hr.id, hr.nom, hr.prenom, hr.date_naissance, hr.bu, hr.date_embauche, hr.salaire_brut,
    hr.type_contrat, hr.nb_jours_cp, hr.adresse_domicile, hr.mode_deplacement, s.sport_declare,
    d.lat AS coords_lat, d.lng AS coords_lng, d.km AS distance_bureau_km,
    coalesce((hr.mode_deplacement = 'marche_running' AND d.km <= p.seuil_marche_km)
          OR (hr.mode_deplacement = 'velo_trottinette' AND d.km <= p.seuil_velo_km), false) AS eligible_prime,
    TIMESTAMP '2026-01-11 06:00:00' AS updated_at
  FROM hr CROSS JOIN params p LEFT JOIN sport s ON s.id = hr.id LEFT JOIN dist d ON d.id = hr.id)"""

GOLD_CTE = EMPLOYEES_CTE + """,
acts AS (SELECT DISTINCT id, employee_id, date_debut FROM strava_activities),
anchor AS (SELECT max(date_debut) AS date_ref FROM acts),
counts AS (SELECT employee_id, count(*) AS n FROM acts, anchor, params p
           WHERE date_debut >= date_ref - to_days(p.fenetre_activites_j) GROUP BY employee_id),
gold AS (SELECT e.id AS employee_id,
    CAST(CASE WHEN e.eligible_prime AND e.salaire_brut IS NOT NULL THEN round(e.salaire_brut * p.taux_prime, 2)
              ELSE 0 END AS DECIMAL(12,2)) AS montant_prime,
    e.eligible_prime,
    coalesce(c.n, 0) >= p.min_activites_be AS eligible_jours_be,
    CAST(coalesce(c.n, 0) AS INTEGER) AS nb_activites_12m,
    CAST(CASE WHEN coalesce(c.n, 0) >= p.min_activites_be THEN p.nb_jours_bienetre ELSE 0 END AS INTEGER) AS nb_jours_bienetre,
    DATE '2026-01-11' AS date_calcul, p.params_version, TIMESTAMP '2026-01-11 06:00:00' AS created_at
  FROM employees e CROSS JOIN params p LEFT JOIN counts c ON c.employee_id = e.id)"""

CLEAN_HR_ROWS = CLEAN_HR_SELECT
LATEST_SPORT_DECLARATION = LATEST_SPORT_SELECT
EMPLOYEES = "WITH " + EMPLOYEES_CTE + " SELECT * FROM employees"
GOLD = "WITH " + GOLD_CTE + " SELECT * FROM gold"

TRAILING_ACTIVITY_COUNTS = "WITH " + PARAMS_CTE + """,
acts AS (SELECT DISTINCT id, employee_id, date_debut FROM strava_activities),
anchor AS (SELECT max(date_debut) AS date_ref FROM acts)
SELECT employee_id, count(*) AS nb_activites_12m, max(date_ref) AS date_ref FROM acts, anchor, params p
WHERE date_debut >= date_ref - to_days(p.fenetre_activites_j) GROUP BY employee_id"""

BU_OVERVIEW = "WITH " + GOLD_CTE + f"""
SELECT e.bu, count(*) AS nb_salaries, count(*) FILTER (WHERE g.eligible_prime) AS nb_eligible_prime,
  CAST(sum(g.montant_prime) AS DECIMAL(22,2)) AS cout_prime_euros,
  count(*) FILTER (WHERE g.eligible_jours_be) AS nb_eligible_be,
  CAST(sum(g.nb_jours_bienetre) AS BIGINT) AS total_jours_be,
  CAST({_rhu("sum(CASE WHEN g.eligible_prime THEN CAST(g.montant_prime * 100 AS HUGEINT) END)",
             "count(CASE WHEN g.eligible_prime THEN g.montant_prime END)")} / 100.0 AS DECIMAL(12,2)) AS prime_moy_euros,
  max(g.params_version) AS params_version, max(g.date_calcul) AS date_calcul
FROM gold g JOIN employees e ON g.employee_id = e.id GROUP BY e.bu"""

BU_COVERAGE = "WITH " + GOLD_CTE + """
SELECT e.bu, count(*) AS nb_salaries, count(*) FILTER (WHERE g.eligible_prime) AS nb_eligible_prime,
  CAST(sum(g.montant_prime) AS DECIMAL(22,2)) AS total_primes,
  count(*) FILTER (WHERE g.eligible_jours_be) AS nb_eligible_be
FROM employees e LEFT JOIN gold g ON e.id = g.employee_id GROUP BY e.bu"""

_DETAIL = """SELECT e.id AS id_salarie, e.nom, e.prenom, e.bu, e.type_contrat, e.mode_deplacement,
  CASE e.mode_deplacement WHEN 'marche_running' THEN 'Marche / Running' WHEN 'velo_trottinette' THEN 'Vélo / Trottinette'
       WHEN 'transports_commun' THEN 'Transports en commun' WHEN 'vehicule' THEN 'Véhicule' ELSE e.mode_deplacement END AS mode_label,
  CAST(round(CAST(e.distance_bureau_km AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS distance_bureau_km,
  e.salaire_brut, g.eligible_prime, g.montant_prime AS montant_prime_euros, g.nb_activites_12m, g.eligible_jours_be,
  g.nb_jours_bienetre AS nb_jours_be, g.params_version
FROM gold g JOIN employees e ON g.employee_id = e.id"""

BONUS_DETAIL = "WITH " + GOLD_CTE + "\n" + _DETAIL

WELLBEING_DETAIL = "WITH " + GOLD_CTE + """
SELECT e.id AS id_salarie, e.nom, e.prenom, e.bu, e.sport_declare, g.nb_activites_12m, g.eligible_jours_be,
  g.nb_jours_bienetre AS nb_jours_be,
  CASE WHEN g.nb_activites_12m >= 25 THEN 'Très actif (25+)' WHEN g.nb_activites_12m >= 15 THEN 'Actif (15-24) — éligible BE'
       WHEN g.nb_activites_12m >= 5 THEN 'Occasionnel (5-14)' ELSE 'Peu actif (0-4)' END AS tranche_activite,
  g.nb_activites_12m >= 15 AS depasse_seuil_15, g.params_version
FROM gold g JOIN employees e ON g.employee_id = e.id"""

BENEFIT_KPIS = "WITH " + GOLD_CTE + f"""
SELECT count(*) AS nb_salaries, count(*) FILTER (WHERE eligible_prime) AS nb_eligible_prime,
  CASE WHEN count(*) > 0 THEN CAST(floor(100 * count(*) FILTER (WHERE eligible_prime) / count(*)) AS INTEGER) END AS pct_eligible_prime,
  count(*) FILTER (WHERE eligible_jours_be) AS nb_eligible_be,
  CASE WHEN count(*) > 0 THEN CAST(floor(100 * count(*) FILTER (WHERE eligible_jours_be) / count(*)) AS INTEGER) END AS pct_eligible_be,
  CAST(coalesce(sum(montant_prime), 0) AS DECIMAL(22,2)) AS cout_total_primes,
  CAST(sum(nb_jours_bienetre) AS BIGINT) AS total_jours_be,
  CAST({_rhu("sum(CAST(nb_activites_12m AS HUGEINT)) * 10", "count(nb_activites_12m)")} / 10.0 AS DECIMAL(10,1)) AS moy_activites,
  max(nb_activites_12m) AS max_activites, max(params_version) AS params_version, max(date_calcul) AS date_calcul,
  (SELECT count(DISTINCT id) FROM strava_activities) AS nb_activites_total
FROM gold"""

BAND_HISTOGRAM = "WITH " + GOLD_CTE + """
SELECT CASE WHEN nb_activites_12m >= 30 THEN '30+ activités' WHEN nb_activites_12m >= 15 THEN '15-29 activités (éligibles BE)'
            WHEN nb_activites_12m >= 5 THEN '5-14 activités' WHEN nb_activites_12m >= 1 THEN '1-4 activités'
            ELSE '0 activité' END AS tranche, count(*) AS nb_salaries
FROM gold GROUP BY 1"""

BONUS_DIAGNOSIS = "WITH " + GOLD_CTE + """
SELECT *, CASE WHEN nb_prime_positive > 0 THEN 'ok' WHEN nb_eligible = 0 THEN 'aucun_eligible'
               WHEN nb_eligible_salaire_null = nb_eligible THEN 'salaires_null' ELSE 'mixte' END AS diagnostic
FROM (SELECT count(*) FILTER (WHERE g.eligible_prime) AS nb_eligible,
        count(*) FILTER (WHERE g.eligible_prime AND e.salaire_brut IS NULL) AS nb_eligible_salaire_null,
        count(*) FILTER (WHERE g.montant_prime > 0) AS nb_prime_positive,
        CAST(sum(g.montant_prime) AS DECIMAL(22,2)) AS total_primes
      FROM gold g JOIN employees e ON g.employee_id = e.id) x"""

TOP_BONUSES = "WITH " + GOLD_CTE + ", detail AS (" + _DETAIL + """)
SELECT CAST(row_number() OVER (ORDER BY montant_prime_euros DESC, id_salarie) AS INTEGER) AS rang, id_salarie, nom, prenom,
  bu, mode_deplacement, distance_bureau_km, montant_prime_euros
FROM detail WHERE eligible_prime ORDER BY montant_prime_euros DESC, id_salarie LIMIT 10"""

RATE_WHAT_IF = "WITH " + GOLD_CTE + ", detail AS (" + _DETAIL + """),
tot AS (SELECT coalesce(sum(salaire_brut), 0) AS s, coalesce(sum(montant_prime_euros), 0) AS m FROM detail WHERE eligible_prime),
rates AS (SELECT CAST(r / 100.0 AS DECIMAL(4,2)) AS taux FROM range(1, 21) t(r))
SELECT taux, CAST(s * taux AS DECIMAL(24,4)) AS cout_simule, CAST(s * taux - m AS DECIMAL(24,4)) AS ecart FROM rates, tot"""

RATE_THRESHOLD_WHAT_IF = "WITH " + EMPLOYEES_CTE + """,
grid AS (SELECT CAST(r AS DECIMAL(4,2)) AS taux, CAST(w AS DOUBLE) AS seuil_marche_km, CAST(b AS DOUBLE) AS seuil_velo_km
         FROM (VALUES (0.03), (0.05), (0.07)) r(r), (VALUES (10), (15), (20)) w(w), (VALUES (20), (25), (30)) b(b)),
x AS (SELECT g.*, e.salaire_brut,
        coalesce((e.mode_deplacement = 'marche_running' AND e.distance_bureau_km <= g.seuil_marche_km)
              OR (e.mode_deplacement = 'velo_trottinette' AND e.distance_bureau_km <= g.seuil_velo_km), false) AS ok
      FROM grid g, employees e)
SELECT taux, seuil_marche_km, seuil_velo_km, count(*) FILTER (WHERE ok) AS nb_eligible,
  CAST(coalesce(sum(CASE WHEN ok THEN round(salaire_brut * taux, 2) END), 0) AS DECIMAL(22,2)) AS cout_total
FROM x GROUP BY ALL"""

COMMUTE_BREAKDOWN = "WITH " + EMPLOYEES_CTE + f"""
SELECT mode_deplacement, count(*) AS nb_salaries, count(*) FILTER (WHERE eligible_prime) AS nb_eligible_prime,
  count(*) FILTER (WHERE salaire_brut IS NULL) AS nb_salaire_null,
  CAST({_rhu("sum(CAST(round(distance_bureau_km * 1000000) AS HUGEINT))", "count(distance_bureau_km) * 10000")} / 100.0
       AS DECIMAL(12,2)) AS distance_moy_km
FROM employees GROUP BY mode_deplacement"""

DECLARED_SPORT_COUNTS = "WITH " + EMPLOYEES_CTE + """
SELECT sport_declare, count(*) AS nb_salaries FROM employees WHERE sport_declare IS NOT NULL GROUP BY 1"""

NEAREST_ELIGIBLE = "WITH " + EMPLOYEES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY distance_bureau_km, id) AS INTEGER) AS rang, id, nom, prenom, mode_deplacement,
  distance_bureau_km FROM employees WHERE eligible_prime ORDER BY distance_bureau_km, id LIMIT 5"""

EMPLOYEE_DIRECTORY = "WITH " + EMPLOYEES_CTE + " SELECT id, nom, prenom, bu, sport_declare FROM employees"

_ACTS = "(SELECT DISTINCT * FROM strava_activities)"

MEASURED_SPORT_STATS = f"""
SELECT sport_type, count(*) AS nb_activites, count(DISTINCT employee_id) AS nb_athletes,
  CAST({_rhu("sum(CAST(round(distance_m * 10) AS HUGEINT))", "count(distance_m) * 100")} / 100.0 AS DECIMAL(12,2)) AS distance_moy_km,
  CAST({_rhu("sum(CAST(duree_s AS HUGEINT))", "count(duree_s) * 6")} / 10.0 AS DECIMAL(12,1)) AS duree_moy_min
FROM {_ACTS} a WHERE distance_m IS NOT NULL GROUP BY sport_type"""

SPORT_SUMMARY = f"""
SELECT sport_type, count(*) AS nb_activites,
  CAST({_rhu("sum(CAST(duree_s AS HUGEINT))", "count(duree_s) * 6")} / 10.0 AS DECIMAL(12,1)) AS duree_moy_min,
  CAST({_rhu("sum(CAST(round(distance_m * 10) AS HUGEINT))", "count(distance_m) * 100")} / 100.0 AS DECIMAL(12,2)) AS distance_moy_km
FROM {_ACTS} a GROUP BY sport_type"""

ACTIVITY_PROFILE = """
SELECT count(*) AS nb_lignes, count(DISTINCT id) AS nb_activites, count(DISTINCT employee_id) AS nb_athletes,
  count(DISTINCT sport_type) AS nb_sports, min(date_debut) AS premiere, max(date_debut) AS derniere
FROM strava_activities"""

FREQUENT_ATHLETES = """
SELECT 2025 AS annee, count(*) AS nb_athletes FROM (
  SELECT employee_id FROM (SELECT DISTINCT id, employee_id, date_debut FROM strava_activities)
  WHERE date_debut >= TIMESTAMP '2025-01-01' AND date_debut < TIMESTAMP '2026-01-01'
  GROUP BY employee_id HAVING count(*) > 15) x"""

TOP_ATHLETES = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, employee_id) AS INTEGER) AS rang, employee_id, n AS nb_activites
FROM (SELECT employee_id, count(DISTINCT id) AS n FROM strava_activities GROUP BY employee_id)
ORDER BY n DESC, employee_id LIMIT 15"""

ORPHAN_ACTIVITY_EMPLOYEES = "WITH " + EMPLOYEES_CTE + """
SELECT employee_id, count(DISTINCT id) AS nb_activites, min(date_debut) AS premiere, max(date_debut) AS derniere
FROM strava_activities WHERE employee_id NOT IN (SELECT id FROM employees) GROUP BY employee_id"""

MONTHLY_ACTIVITY = "WITH " + EMPLOYEES_CTE + f""",
g AS (SELECT employee_id, sport_type, CAST(date_trunc('month', date_debut) AS DATE) AS mois, source, count(*) AS n,
        sum(CAST(round(distance_m * 10) AS HUGEINT)) AS s10, count(distance_m) AS nm,
        sum(CAST(duree_s AS HUGEINT)) AS ss, count(duree_s) AS ns
      FROM {_ACTS} a GROUP BY ALL)
SELECT g.employee_id AS id_salarie, e.nom, e.prenom, e.bu, g.sport_type AS sport, g.mois,
  CAST(year(g.mois) AS INTEGER) AS annee, CAST(month(g.mois) AS INTEGER) AS num_mois,
  strftime(g.mois, '%b %Y') AS label_mois, g.source, g.n AS nb_activites,
  CAST(CASE WHEN nm > 0 THEN {_rhu("s10", "nm * 100")} END / 100.0 AS DECIMAL(12,2)) AS distance_moy_km,
  CAST(CASE WHEN ns > 0 THEN {_rhu("ss", "ns * 6")} END / 10.0 AS DECIMAL(12,1)) AS duree_moy_min,
  CAST({_rhu("s10", "100")} / 100.0 AS DECIMAL(14,2)) AS distance_tot_km
FROM g LEFT JOIN employees e ON e.id = g.employee_id"""

ACTIVITY_DISPLAY_LABELS = """
SELECT id,
  CASE WHEN distance_m IS NULL OR distance_m <= 0 THEN ''
       ELSE replace(CAST(round(CAST(distance_m AS DECIMAL(24,4)) / 1000, 1) AS DECIMAL(24,1))::VARCHAR, '.', ',') || ' km' END AS distance_label,
  CASE WHEN duree_s IS NULL OR duree_s <= 0 THEN '?'
       WHEN duree_s // 60 < 60 THEN (duree_s // 60)::VARCHAR || ' min'
       WHEN (duree_s // 60) % 60 = 0 THEN (duree_s // 3600)::VARCHAR || 'h'
       ELSE (duree_s // 3600)::VARCHAR || 'h ' || lpad(((duree_s // 60) % 60)::VARCHAR, 2, '0') || 'min' END AS duration_label,
  CASE WHEN distance_m IS NULL OR distance_m = 0 THEN '—'
       ELSE CAST(round(CAST(distance_m AS DECIMAL(24,4)) / 1000, 1) AS DECIMAL(24,1))::VARCHAR || ' km' END AS feed_distance,
  CASE WHEN duree_s IS NULL OR duree_s = 0 THEN '—'
       WHEN floor(duree_s / 60) < 60 THEN CAST(floor(duree_s / 60) AS BIGINT)::VARCHAR || 'min'
       ELSE CAST(floor(floor(duree_s / 60) / 60) AS BIGINT)::VARCHAR || 'h'
            || lpad(CAST(floor(duree_s / 60) - 60 * floor(floor(duree_s / 60) / 60) AS BIGINT)::VARCHAR, 2, '0') END AS feed_duration
FROM (SELECT DISTINCT id, distance_m, duree_s FROM strava_activities)"""

ROUTE_CACHE_AUDIT = """
SELECT mode_transport, count(*) AS nb_entrees, coalesce(mode_transport IN ('walking', 'bicycling'), false) AS ok
FROM gmaps_cache GROUP BY mode_transport"""

CONFIG_LISTING = "SELECT cle AS parametre, valeur, description, updated_at AS mis_a_jour FROM config"

RECENT_RUNS = """
SELECT id, flow_name AS flow, etape, statut, debut, fin, duree_ms, nb_lignes, erreur FROM pipeline_runs
ORDER BY debut DESC, id DESC LIMIT 200"""

QUALITY_HISTORY = """
SELECT run_id, run_at AS date_run, suite_name AS suite, regle, table_cible, colonne, severite, resultat AS resultat_ok,
  CASE WHEN resultat THEN 'OK' WHEN severite = 'BLOQUANT' THEN 'BLOQUANT' ELSE 'WARNING' END AS statut, detail,
  run_at = (SELECT max(run_at) FROM data_quality_results) AS dernier_run
FROM data_quality_results"""

LOAD_PARAMETERS = "WITH " + PARAMS_CTE + " SELECT * FROM params"

REFERENCE_SQL = {
    "clean_hr_rows": CLEAN_HR_ROWS,
    "latest_sport_declaration": LATEST_SPORT_DECLARATION,
    "load_parameters": LOAD_PARAMETERS,
    "build_silver_employees": EMPLOYEES,
    "compute_benefits_gold": GOLD,
    "trailing_activity_counts": TRAILING_ACTIVITY_COUNTS,
    "bu_overview": BU_OVERVIEW,
    "bu_coverage": BU_COVERAGE,
    "bonus_detail": BONUS_DETAIL,
    "wellbeing_detail": WELLBEING_DETAIL,
    "benefit_kpis": BENEFIT_KPIS,
    "band_histogram": BAND_HISTOGRAM,
    "bonus_diagnosis": BONUS_DIAGNOSIS,
    "top_bonuses": TOP_BONUSES,
    "rate_what_if": RATE_WHAT_IF,
    "rate_threshold_what_if": RATE_THRESHOLD_WHAT_IF,
    "commute_breakdown": COMMUTE_BREAKDOWN,
    "declared_sport_counts": DECLARED_SPORT_COUNTS,
    "nearest_eligible": NEAREST_ELIGIBLE,
    "employee_directory": EMPLOYEE_DIRECTORY,
    "measured_sport_stats": MEASURED_SPORT_STATS,
    "sport_summary": SPORT_SUMMARY,
    "activity_profile": ACTIVITY_PROFILE,
    "frequent_athletes": FREQUENT_ATHLETES,
    "top_athletes": TOP_ATHLETES,
    "orphan_activity_employees": ORPHAN_ACTIVITY_EMPLOYEES,
    "monthly_activity": MONTHLY_ACTIVITY,
    "activity_display_labels": ACTIVITY_DISPLAY_LABELS,
    "route_cache_audit": ROUTE_CACHE_AUDIT,
    "config_listing": CONFIG_LISTING,
    "recent_runs": RECENT_RUNS,
    "quality_history": QUALITY_HISTORY,
}


WELLBEING_ELIGIBILITY_BY_MONTH = "WITH " + EMPLOYEES_CTE + """,
ends AS (SELECT m AS mois, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND AS anchor
         FROM (SELECT CAST(range AS DATE) AS m FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))),
acts AS (SELECT DISTINCT id, employee_id, date_debut, created_at FROM strava_activities),
per AS (SELECT ends.mois, a.employee_id, count(*) AS n,
               count(*) FILTER (WHERE a.created_at <= ends.anchor) AS n_connu
        FROM ends, params p, acts a JOIN employees e ON e.id = a.employee_id
        WHERE a.date_debut <= ends.anchor AND a.date_debut >= ends.anchor - to_days(p.fenetre_activites_j)
        GROUP BY ends.mois, a.employee_id)
SELECT ends.mois,
  count(per.employee_id) FILTER (WHERE per.n >= p.min_activites_be) AS nb_eligibles,
  count(per.employee_id) FILTER (WHERE per.n_connu >= p.min_activites_be) AS nb_eligibles_connus,
  CAST(count(per.employee_id) FILTER (WHERE per.n >= p.min_activites_be) * max(p.nb_jours_bienetre) AS BIGINT) AS jours_be
FROM ends CROSS JOIN params p LEFT JOIN per ON per.mois = ends.mois GROUP BY ends.mois"""

LAYER_RECONCILIATION = "WITH " + GOLD_CTE + """,
src AS (SELECT DISTINCT id, source FROM strava_activities)
SELECT 'raw_rh_lignes' AS mesure, (SELECT count(*) FROM raw_rh) AS valeur
UNION ALL SELECT 'raw_sport_lignes', (SELECT count(*) FROM raw_sport)
UNION ALL SELECT 'activites_generator', (SELECT count(*) FROM src WHERE source = 'generator')
UNION ALL SELECT 'activites_manual', (SELECT count(*) FROM src WHERE source = 'manual')
UNION ALL SELECT 'activites_autres', (SELECT count(*) FROM src WHERE source IS NULL OR source NOT IN ('generator', 'manual'))
UNION ALL SELECT 'salaries', (SELECT count(*) FROM employees)
UNION ALL SELECT 'gold_lignes', (SELECT count(*) FROM gold)
UNION ALL SELECT 'cache_entrees', (SELECT count(*) FROM gmaps_cache)
UNION ALL SELECT 'qualite_resultats', (SELECT count(*) FROM data_quality_results)"""

STAGE_PRECONDITIONS = "WITH " + EMPLOYEES_CTE + """
SELECT (SELECT count(DISTINCT id) FROM strava_activities) AS nb_activites, (SELECT count(*) FROM employees) AS nb_salaries,
  (SELECT count(*) FROM raw_rh) AS nb_raw_rh,
  (SELECT count(DISTINCT id) FROM strava_activities) >= 100 AND (SELECT count(*) FROM employees) >= 100
    AND (SELECT count(*) FROM raw_rh) >= 10 AS ok"""

SILVER_PROFILE = "WITH " + EMPLOYEES_CTE + f"""
SELECT count(*) AS nb_salaries, count(sport_declare) AS nb_avec_sport, count(distance_bureau_km) AS nb_avec_distance,
  count(*) FILTER (WHERE eligible_prime) AS nb_eligible_prime, count(*) FILTER (WHERE salaire_brut IS NULL) AS nb_salaire_null,
  CAST({_rhu("sum(CAST(round(distance_bureau_km * 1000000) AS HUGEINT))", "count(distance_bureau_km) * 100000")} / 10.0 AS DECIMAL(10,1)) AS distance_moy_km,
  CAST(round(CAST(min(distance_bureau_km) AS DECIMAL(24,6)), 1) AS DECIMAL(10,1)) AS distance_min_km,
  CAST(round(CAST(max(distance_bureau_km) AS DECIMAL(24,6)), 1) AS DECIMAL(10,1)) AS distance_max_km,
  CAST({_rhu("sum(CAST(salaire_brut * 100 AS HUGEINT))", "count(salaire_brut)")} / 100.0 AS DECIMAL(14,2)) AS salaire_moy,
  min(salaire_brut) AS salaire_min, max(salaire_brut) AS salaire_max
FROM employees"""


def _filled(table: str, cols: list[str], text: bool = True) -> str:
    parts = []
    for c in cols:
        cond = f"{c} IS NOT NULL" if c == "inserted_at" else f"{_tok(c)} IS NOT NULL"
        parts.append(f"SELECT 'filled' AS kind, '{table}.{c}' AS valeur, count(*) FILTER (WHERE {cond}) AS n FROM {table}")
    return " UNION ALL ".join(parts)


RAW_PROFILE = ("SELECT 'rows' AS kind, 'raw_rh' AS valeur, count(*) AS n FROM raw_rh UNION ALL "
               "SELECT 'rows', 'raw_sport', count(*) FROM raw_sport UNION ALL "
               + _filled("raw_rh", ["id_salarie", "nom", "prenom", "date_naissance", "bu", "date_embauche", "salaire_brut",
                                    "type_contrat", "nb_jours_cp", "adresse_domicile", "mode_deplacement", "source_file",
                                    "inserted_at"])
               + " UNION ALL " + _filled("raw_sport", ["id_salarie", "pratique_sport", "inserted_at", "source_file"])
               + " UNION ALL SELECT 'mode', mode_deplacement, count(*) FROM raw_rh GROUP BY mode_deplacement"
               + " UNION ALL SELECT 'sport', pratique_sport, count(*) FROM raw_sport GROUP BY pratique_sport")


def _rule(name: str, table: str, col: str | None, sev: str, total: str, fails: str) -> str:
    c = "NULL" if col is None else f"'{col}'"
    return (f"SELECT '{name}' AS regle, '{table}' AS table_cible, CAST({c} AS VARCHAR) AS colonne, '{sev}' AS severite, "
            f"CAST({total} AS BIGINT) AS nb_total, CAST({fails} AS BIGINT) AS nb_echecs, ({fails}) = 0 AS resultat, "
            f"CAST({fails} AS VARCHAR) || ' échec(s) sur ' || CAST({total} AS VARCHAR) || ' ligne(s)' AS detail")


_LIMITS_CTE = ", x AS (SELECT e.*, p.seuil_marche_km AS wm, p.seuil_velo_km AS wv FROM employees e, params p)\n"
EMPLOYEE_RULES_BODY = " UNION ALL ".join(
        f"SELECT * FROM ({_rule(n, 'employees', c, sev, f'(SELECT count(*) FROM x WHERE {scope})', f'(SELECT count(*) FROM x WHERE ({scope}) AND coalesce({fail}, false))')})"
        for n, c, sev, scope, fail in [
            ("mode_deplacement_enum", "mode_deplacement", "BLOQUANT", "mode_deplacement IS NOT NULL",
             "mode_deplacement NOT IN ('marche_running', 'velo_trottinette', 'transports_commun', 'vehicule')"),
            ("id_sans_decimal", "id", "BLOQUANT", "true", "contains(id, '.')"),
            ("eligible_prime_coherence", "eligible_prime", "BLOQUANT", "eligible_prime",
             "mode_deplacement IN ('transports_commun', 'vehicule') OR (mode_deplacement = 'marche_running' AND distance_bureau_km > wm)"
             " OR (mode_deplacement = 'velo_trottinette' AND distance_bureau_km > wv)"),
            ("salaire_plausible", "salaire_brut", "WARNING", "salaire_brut IS NOT NULL", "NOT (salaire_brut BETWEEN 1 AND 500000)"),
            ("anomalie_declaration_marche", "distance_bureau_km", "WARNING",
             "mode_deplacement = 'marche_running' AND distance_bureau_km IS NOT NULL", "distance_bureau_km > wm"),
            ("anomalie_declaration_velo", "distance_bureau_km", "WARNING",
             "mode_deplacement = 'velo_trottinette' AND distance_bureau_km IS NOT NULL", "distance_bureau_km > wv"),
        ])

CHECK_EMPLOYEE_RULES = "WITH " + EMPLOYEES_CTE + _LIMITS_CTE + EMPLOYEE_RULES_BODY

_ACTIVITY_CTE = """,
a AS (SELECT DISTINCT id, employee_id, distance_m, date_debut FROM strava_activities),
ids AS (SELECT DISTINCT employee_id FROM strava_activities)
"""
ACTIVITY_RULES_BODY = " UNION ALL ".join([
    "SELECT * FROM (" + _rule("distance_sport_positive", "strava_activities", "distance_m", "BLOQUANT",
                              "(SELECT count(*) FROM a WHERE distance_m IS NOT NULL)",
                              "(SELECT count(*) FROM a WHERE distance_m <= 0)") + ")",
    "SELECT * FROM (" + _rule("employee_id_fk", "strava_activities", "employee_id", "BLOQUANT",
                              "(SELECT count(*) FROM ids)",
                              "(SELECT count(*) FROM ids WHERE employee_id NOT IN (SELECT id FROM employees))") + ")",
    "SELECT * FROM (" + _rule("dates_strava_fenetre_2025", "strava_activities", "date_debut", "WARNING",
                              "(SELECT count(*) FROM a)",
                              "(SELECT count(*) FROM a WHERE date_debut < TIMESTAMP '2025-01-01 00:00:00' "
                              "OR date_debut > TIMESTAMP '2025-12-31 23:59:59')") + ")"])
CHECK_ACTIVITY_RULES = "WITH " + EMPLOYEES_CTE + _ACTIVITY_CTE + ACTIVITY_RULES_BODY

GOLD_RULES_BODY = " UNION ALL ".join([
    "SELECT * FROM (" + _rule("gold_non_vide", "avantages_calcules", None, "BLOQUANT", "(SELECT count(*) FROM gold)",
                              "(CASE WHEN (SELECT count(*) FROM gold) = 0 THEN 1 ELSE 0 END)") + ")",
    "SELECT * FROM (" + _rule("prime_coherence_gold", "avantages_calcules", "montant_prime", "BLOQUANT",
                              "(SELECT count(*) FROM gold WHERE eligible_prime)",
                              "(SELECT count(*) FROM gold WHERE eligible_prime AND (montant_prime IS NULL OR montant_prime <= 0))") + ")"])
CHECK_GOLD_RULES = "WITH " + GOLD_CTE + "\n" + GOLD_RULES_BODY

QUALITY_GATE = ("WITH " + GOLD_CTE + _LIMITS_CTE + _ACTIVITY_CTE + ", res AS (" + EMPLOYEE_RULES_BODY
                + " UNION ALL " + ACTIVITY_RULES_BODY + " UNION ALL " + GOLD_RULES_BODY + """)
SELECT *, CASE WHEN nb_bloquants_ko > 0 THEN 'blocked' WHEN nb_warnings_ko > 0 THEN 'warnings' ELSE 'passed' END AS verdict,
  nb_bloquants_ko = 0 AS pipeline_ok
FROM (SELECT count(*) AS nb_regles, count(*) FILTER (WHERE resultat) AS nb_ok,
        count(*) FILTER (WHERE severite = 'BLOQUANT' AND NOT resultat) AS nb_bloquants_ko,
        count(*) FILTER (WHERE severite <> 'BLOQUANT' AND NOT resultat) AS nb_warnings_ko FROM res) g""")

ACTIVITY_WITH_EMPLOYEE = "WITH " + EMPLOYEES_CTE + """
SELECT a.*, e.nom, e.prenom, e.bu FROM (SELECT DISTINCT * FROM strava_activities) a LEFT JOIN employees e ON e.id = a.employee_id"""

ATHLETE_ROSTER = f"""
SELECT d.id_salarie, h.nom, h.prenom, d.sport_type, d.sport_row_id, h.rh_row_id FROM
  (SELECT {_id('id_salarie')} AS id_salarie, {_trim('pratique_sport')} AS sport_type, id AS sport_row_id FROM raw_sport
   WHERE {_tok('pratique_sport')} IS NOT NULL AND {_id('id_salarie')} IS NOT NULL) d
LEFT JOIN (SELECT {_id('id_salarie')} AS rh_id, nom, prenom, id AS rh_row_id FROM raw_rh WHERE {_id('id_salarie')} IS NOT NULL) h
  ON h.rh_id = d.id_salarie"""

ACTIVITY_MEASURES = "WITH " + EMPLOYEES_CTE + f""",
g AS (SELECT sport_type AS sport, CAST(date_trunc('month', date_debut) AS DATE) AS mois, source, employee_id, count(*) AS n,
        sum(CAST(round(distance_m * 10) AS HUGEINT)) AS s10, count(distance_m) AS nm
      FROM {_ACTS} a GROUP BY ALL),
m AS (SELECT sport, mois, source, n, {_rhu("s10", "100")} AS tot100, CASE WHEN nm > 0 THEN {_rhu("s10", "nm * 100")} END AS moy100 FROM g)
SELECT sport, 'T' || quarter(mois) || ' ' || year(mois) AS trimestre, CAST(sum(n) AS BIGINT) AS nb_activites,
  CAST(sum(n) FILTER (WHERE source = 'generator') AS BIGINT) AS nb_generees,
  CAST(sum(n) FILTER (WHERE source = 'manual') AS BIGINT) AS nb_manuelles,
  CAST(sum(tot100) / 100.0 AS DECIMAL(22,2)) AS distance_tot_km,
  CAST({_rhu("sum(moy100)", "count(moy100)")} / 100.0 AS DECIMAL(12,2)) AS distance_moy_km
FROM m GROUP BY ALL"""

LAST_SUCCESSFUL_RUN = """
SELECT id, run_id, etape, debut, fin, nb_lignes,
  TRY_CAST(json_extract_string(TRY_CAST(metadata AS JSON), '$.seed') AS BIGINT) AS seed,
  coalesce(TRY_CAST(json_extract_string(TRY_CAST(metadata AS JSON), '$.nb_athletes') AS BIGINT), 0) AS nb_athletes,
  coalesce(TRY_CAST(json_extract_string(TRY_CAST(metadata AS JSON), '$.dry_run') AS BOOLEAN), false) AS dry_run
FROM pipeline_runs WHERE flow_name = 'generate_activities' AND statut = 'SUCCESS'
ORDER BY debut DESC, id DESC LIMIT 1"""

QUALITY_SCORECARD = """
WITH mx AS (SELECT max(run_at) AS m FROM data_quality_results),
last AS (SELECT r.* FROM data_quality_results r, mx WHERE r.run_at = mx.m)
SELECT (SELECT count(DISTINCT regle) FROM last) AS nb_regles,
  (SELECT count(*) FROM last WHERE resultat) AS nb_ok,
  CASE WHEN (SELECT count(DISTINCT regle) FROM last) > 0
       THEN (SELECT count(*) FROM last WHERE resultat) / (SELECT count(DISTINCT regle) FROM last) END AS part_ok,
  (SELECT count(*) FROM last WHERE severite = 'BLOQUANT' AND resultat = false) AS nb_bloquants_ko,
  (SELECT count(*) FROM data_quality_results, mx WHERE run_at BETWEEN mx.m - INTERVAL 24 HOUR AND mx.m) AS nb_total_recent,
  (SELECT count(*) FROM data_quality_results, mx WHERE resultat AND run_at BETWEEN mx.m - INTERVAL 24 HOUR AND mx.m) AS nb_ok_recent"""

PENDING_ROUTE_LOOKUPS = "WITH " + EMPLOYEES_CTE.split(",\ntrips AS")[0] + f""",
t AS (SELECT {_trim('hr.adresse_domicile')} AS origin, {_trim('p.adresse_bureau')} AS destination,
        CASE hr.mode_deplacement WHEN 'marche_running' THEN 'walking' ELSE 'bicycling' END AS mode
      FROM hr, params p
      WHERE hr.mode_deplacement IN ('marche_running', 'velo_trottinette')
        AND hr.adresse_domicile IS NOT NULL AND {_trim('hr.adresse_domicile')} <> ''),
k AS (SELECT sha256(lower(origin) || '|' || lower(destination) || '|' || mode) AS adresse_hash, * FROM t)
SELECT adresse_hash, min(origin) AS origin, min(destination) AS destination, min(mode) AS mode, count(*) AS nb_salaries
FROM k WHERE adresse_hash NOT IN (SELECT adresse_hash FROM gmaps_cache) GROUP BY adresse_hash"""

REFERENCE_SQL.update({
    "wellbeing_eligibility_by_month": WELLBEING_ELIGIBILITY_BY_MONTH,
    "layer_reconciliation": LAYER_RECONCILIATION,
    "stage_preconditions": STAGE_PRECONDITIONS,
    "silver_profile": SILVER_PROFILE,
    "raw_profile": RAW_PROFILE,
    "check_employee_rules": CHECK_EMPLOYEE_RULES,
    "check_activity_rules": CHECK_ACTIVITY_RULES,
    "check_gold_rules": CHECK_GOLD_RULES,
    "activity_with_employee": ACTIVITY_WITH_EMPLOYEE,
    "athlete_roster": ATHLETE_ROSTER,
    "activity_measures": ACTIVITY_MEASURES,
    "last_successful_run": LAST_SUCCESSFUL_RUN,
    "quality_scorecard": QUALITY_SCORECARD,
    "pending_route_lookups": PENDING_ROUTE_LOOKUPS,
})


def _jtxt(k: str) -> str:
    return f"json_extract_string(j, '$.{k}')"


_FORM_NUM = "'[+-]?[0-9]+(\\.[0-9]+)?'"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


VALIDATE_SUBMISSIONS = f"""
WITH posts AS (SELECT DISTINCT id, created_at, payload FROM submissions),
p AS (SELECT id, created_at,
        CASE WHEN json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS j
      FROM posts),
v AS (SELECT id, created_at, j, {_jtxt('employee_id')} AS emp, {_jtxt('sport_type')} AS sport,
        {_jtxt('duree_min')} AS dur, {_jtxt('distance_km')} AS km, {_jtxt('commentaire')} AS com FROM p),
r AS (SELECT *,
        CASE WHEN regexp_full_match({_trim('dur')}, {_FORM_NUM}) THEN CAST({_trim('dur')} AS DECIMAL(38,10)) END AS minutes,
        CASE WHEN regexp_full_match({_trim('km')}, {_FORM_NUM}) THEN CAST({_trim('km')} AS DECIMAL(38,10)) END AS kms
      FROM v),
c AS (SELECT *, CASE WHEN j IS NULL THEN 'invalid_json' WHEN {_blank('emp')} THEN 'missing_employee'
        WHEN {_blank('sport')} THEN 'missing_sport' WHEN {_blank('dur')} THEN 'missing_duration'
        WHEN minutes IS NULL OR minutes < 1 THEN 'invalid_duration'
        WHEN NOT {_blank('km')} AND kms IS NULL THEN 'invalid_distance' END AS reject_reason FROM r)
SELECT id,
  CASE WHEN reject_reason IS NULL THEN {_trim('emp')} END AS employee_id,
  CASE WHEN reject_reason IS NULL THEN {_trim('sport')} END AS sport_type,
  CASE WHEN reject_reason IS NULL THEN created_at END AS date_debut,
  CASE WHEN reject_reason IS NULL THEN created_at + to_seconds(CAST(floor(minutes) * 60 AS BIGINT)) END AS date_fin,
  CASE WHEN reject_reason IS NULL AND kms > 0 THEN CAST(round(kms * 1000, 1) AS DOUBLE) END AS distance_m,
  CASE WHEN reject_reason IS NULL THEN CAST(floor(minutes) * 60 AS INTEGER) END AS duree_s,
  CASE WHEN reject_reason IS NULL AND NOT {_blank('com')} THEN com END AS commentaire,
  CASE WHEN reject_reason IS NULL THEN 'manual' END AS source,
  created_at, reject_reason
FROM c"""

BENEFIT_MEASURES = "WITH " + GOLD_CTE + ", detail AS (" + _DETAIL + f""")
SELECT bu, type_contrat, count(*) AS nb_salaries, count(*) FILTER (WHERE eligible_prime) AS nb_eligible_prime,
  count(*) FILTER (WHERE eligible_prime) / count(*) AS part_eligible_prime,
  CAST(sum(montant_prime_euros) AS DECIMAL(22,2)) AS cout_total,
  CAST({_rhu("sum(CASE WHEN eligible_prime THEN CAST(montant_prime_euros * 100 AS HUGEINT) END)", "count(CASE WHEN eligible_prime THEN montant_prime_euros END)")} / 100.0 AS DECIMAL(12,2)) AS prime_moy_eligibles,
  CAST({_rhu("sum(CAST(salaire_brut * 100 AS HUGEINT))", "count(salaire_brut)")} / 100.0 AS DECIMAL(14,2)) AS salaire_moy,
  count(*) FILTER (WHERE eligible_jours_be) AS nb_eligible_be,
  count(*) FILTER (WHERE eligible_jours_be) / count(*) AS part_eligible_be,
  CAST(sum(nb_jours_be) AS BIGINT) AS total_jours_be,
  CAST({_rhu("sum(CAST(nb_activites_12m AS HUGEINT)) * 10", "count(nb_activites_12m)")} / 10.0 AS DECIMAL(10,1)) AS moy_activites,
  max(nb_activites_12m) AS max_activites,
  CAST(CASE WHEN count(*) FILTER (WHERE eligible_prime) > 0 THEN
       {_rhu("sum(CAST(montant_prime_euros * 100 AS HUGEINT))", "count(*) FILTER (WHERE eligible_prime)")} END / 100.0 AS DECIMAL(12,2)) AS cout_par_eligible
FROM detail GROUP BY bu, type_contrat"""

REFERENCE_SQL.update({
    "benefit_measures": BENEFIT_MEASURES,
})


DECLARED_VS_PRACTISED_SPORT = "WITH " + EMPLOYEES_CTE + f""",
per AS (SELECT employee_id, {_sport('sport_type')} AS sport, count(DISTINCT id) AS n FROM strava_activities GROUP BY ALL),
top AS (SELECT employee_id, sport, n FROM per
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY n DESC, sport ASC NULLS LAST) = 1),
tot AS (SELECT employee_id, sum(n) AS n FROM per GROUP BY employee_id)
SELECT e.id, e.nom, e.prenom, e.bu, e.sport_declare, t.sport AS sport_principal,
  CAST(coalesce(t.n, 0) AS BIGINT) AS nb_activites_sport, CAST(coalesce(tot.n, 0) AS BIGINT) AS nb_activites,
  e.sport_declare = t.sport AS concordant
FROM employees e LEFT JOIN top t ON t.employee_id = e.id LEFT JOIN tot ON tot.employee_id = e.id"""

REFERENCE_SQL["declared_vs_practised_sport"] = DECLARED_VS_PRACTISED_SPORT


QUALITY_FAILED_ROWS = "WITH " + GOLD_CTE + """,
x AS (SELECT e.*, p.seuil_marche_km AS wm, p.seuil_velo_km AS wv FROM employees e, params p),
a AS (SELECT DISTINCT id, employee_id, distance_m, date_debut FROM strava_activities)
SELECT 'mode_deplacement_enum' AS regle, id AS cle FROM x
  WHERE mode_deplacement IS NOT NULL AND mode_deplacement NOT IN ('marche_running', 'velo_trottinette', 'transports_commun', 'vehicule')
UNION ALL SELECT 'id_sans_decimal', id FROM x WHERE contains(id, '.')
UNION ALL SELECT 'eligible_prime_coherence', id FROM x WHERE eligible_prime AND coalesce(
  mode_deplacement IN ('transports_commun', 'vehicule') OR (mode_deplacement = 'marche_running' AND distance_bureau_km > wm)
  OR (mode_deplacement = 'velo_trottinette' AND distance_bureau_km > wv), false)
UNION ALL SELECT 'salaire_plausible', id FROM x WHERE salaire_brut IS NOT NULL AND NOT (salaire_brut BETWEEN 1 AND 500000)
UNION ALL SELECT 'anomalie_declaration_marche', id FROM x
  WHERE mode_deplacement = 'marche_running' AND distance_bureau_km > wm
UNION ALL SELECT 'anomalie_declaration_velo', id FROM x
  WHERE mode_deplacement = 'velo_trottinette' AND distance_bureau_km > wv
UNION ALL SELECT 'distance_sport_positive', CAST(id AS VARCHAR) FROM a WHERE distance_m <= 0
UNION ALL SELECT DISTINCT 'employee_id_fk', employee_id FROM strava_activities WHERE employee_id NOT IN (SELECT id FROM employees)
UNION ALL SELECT 'dates_strava_fenetre_2025', CAST(id AS VARCHAR) FROM a
  WHERE date_debut < TIMESTAMP '2025-01-01 00:00:00' OR date_debut > TIMESTAMP '2025-12-31 23:59:59'
UNION ALL SELECT 'prime_coherence_gold', employee_id FROM gold WHERE eligible_prime AND (montant_prime IS NULL OR montant_prime <= 0)"""

REFERENCE_SQL["quality_failed_rows"] = QUALITY_FAILED_ROWS
REFERENCE_SQL["quality_gate"] = QUALITY_GATE


EMPLOYEE_HISTORY = f"""
WITH c AS (SELECT h.*, r.inserted_at, struct_pack(a := lower({_trim('h.bu')}), b := h.salaire_brut, c := lower({_trim('h.type_contrat')}),
             d := lower({_trim('h.adresse_domicile')}), e := h.mode_deplacement) AS v
           FROM ({CLEAN_HR_SELECT}) h JOIN raw_rh r ON r.id = h.raw_id WHERE h.id IS NOT NULL),
f AS (SELECT *, lag(raw_id) OVER w IS NULL OR v IS DISTINCT FROM lag(v) OVER w AS opens FROM c WINDOW w AS (PARTITION BY id ORDER BY raw_id)),
n AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY id ORDER BY raw_id) AS version FROM f),
g AS (SELECT id, CAST(version AS INTEGER) AS version, arg_min(inserted_at, raw_id) AS valide_du, max(raw_id) AS last FROM n GROUP BY ALL)
SELECT g.id, g.version, g.valide_du, lead(g.valide_du) OVER w AS valide_au, c.bu, c.salaire_brut, c.type_contrat, c.adresse_domicile,
  c.mode_deplacement, lead(g.version) OVER w IS NULL AS actuel
FROM g JOIN c ON c.raw_id = g.last WINDOW w AS (PARTITION BY g.id ORDER BY g.version)"""

FLOW_INCIDENTS = """
WITH r AS (SELECT *, count(*) FILTER (WHERE statut = 'SUCCESS') OVER (PARTITION BY flow_name, etape ORDER BY debut, id) AS successes
           FROM pipeline_runs WHERE statut IN ('SUCCESS', 'FAILED')),
f AS (SELECT flow_name, etape, successes, first(id ORDER BY debut, id) AS premier_id, min(debut) AS premier_echec, max(debut) AS dernier_echec,
        count(*) AS nb_echecs, last(erreur ORDER BY debut, id) AS derniere_erreur FROM r WHERE statut = 'FAILED' GROUP BY ALL)
SELECT f.premier_id, f.flow_name AS flow, f.etape, f.premier_echec, f.dernier_echec, f.nb_echecs, f.derniere_erreur, s.debut AS retabli
FROM f LEFT JOIN r s ON s.statut = 'SUCCESS' AND s.flow_name = f.flow_name AND s.etape IS NOT DISTINCT FROM f.etape
  AND s.successes = f.successes + 1"""

WELLBEING_OVERLAP_AUDIT = "WITH " + GOLD_CTE + """,
w AS (SELECT DISTINCT s.id, s.employee_id, s.date_debut AS a,
        greatest(coalesce(s.date_fin, s.date_debut + to_seconds(s.duree_s)), s.date_debut + INTERVAL 1 MICROSECOND) AS b
      FROM strava_activities s, anchor, params p WHERE s.date_debut >= date_ref - to_days(p.fenetre_activites_j)),
n AS (SELECT *, max(b) OVER (PARTITION BY employee_id ORDER BY a, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM w),
s AS (SELECT employee_id, count(*) AS nb_activites, count(*) FILTER (WHERE reached IS NULL OR a >= reached) AS nb_seances FROM n GROUP BY ALL)
SELECT s.employee_id, s.nb_activites, s.nb_seances, s.nb_seances >= p.min_activites_be AS reste_eligible
FROM s JOIN gold g ON g.employee_id = s.employee_id AND g.eligible_jours_be, params p WHERE s.nb_seances < s.nb_activites"""

BONUS_COST_BY_MONTH = "WITH " + PARAMS_CTE + f""",
ends AS (SELECT CAST(range AS DATE) AS mois, range + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS fin
         FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)),
hr AS (SELECT ends.mois, ends.fin, c.* FROM ends JOIN raw_rh r ON r.inserted_at <= ends.fin JOIN ({CLEAN_HR_SELECT}) c ON c.raw_id = r.id
       WHERE c.id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ends.mois, c.id ORDER BY c.raw_id DESC) = 1),
keyed AS (SELECT hr.*, CASE WHEN {_trim('hr.adresse_domicile')} <> '' THEN sha256(lower({_trim('hr.adresse_domicile')}) || '|' ||
            lower({_trim('p.adresse_bureau')}) || '|' || CASE hr.mode_deplacement WHEN 'marche_running' THEN 'walking'
            WHEN 'velo_trottinette' THEN 'bicycling' END) END AS k FROM hr, params p),
answers AS (SELECT sha256(lower({_trim('origin')}) || '|' || lower({_trim('destination')}) || '|' || mode) AS k, distance_m FROM routes
            QUALIFY row_number() OVER (PARTITION BY k ORDER BY origin, destination, distance_m, lat, lng) = 1),
d AS (SELECT keyed.*, CASE WHEN c.adresse_hash IS NOT NULL THEN c.distance_km ELSE {_rhu("a.distance_m", "10")} / 100.0 END AS km
      FROM keyed LEFT JOIN gmaps_cache c ON c.adresse_hash = k LEFT JOIN answers a USING (k)),
e AS (SELECT d.*, coalesce((mode_deplacement = 'marche_running' AND km <= p.seuil_marche_km)
        OR (mode_deplacement = 'velo_trottinette' AND km <= p.seuil_velo_km), false) AS eligible FROM d, params p),
acts AS (SELECT DISTINCT id, employee_id, date_debut FROM strava_activities),
be AS (SELECT e.mois, e.id FROM e, params p, acts a WHERE a.employee_id = e.id AND a.date_debut <= e.fin
         AND a.date_debut >= e.fin - to_days(p.fenetre_activites_j)
       GROUP BY e.mois, e.id, p.min_activites_be HAVING count(*) >= p.min_activites_be)
SELECT ends.mois, count(e.id) AS nb_salaries, count(*) FILTER (WHERE e.eligible) AS nb_eligible_prime,
  CAST(coalesce(sum(CASE WHEN e.eligible THEN round(e.salaire_brut * p.taux_prime, 2) END), 0) AS DECIMAL(22,2)) AS cout_prime,
  count(be.id) AS nb_eligible_be, count(be.id) * p.nb_jours_bienetre AS jours_be
FROM ends CROSS JOIN params p LEFT JOIN e ON e.mois = ends.mois LEFT JOIN be ON be.mois = e.mois AND be.id = e.id
GROUP BY ends.mois, p.nb_jours_bienetre"""

REFERENCE_SQL.update({
    "employee_history": EMPLOYEE_HISTORY,
    "flow_incidents": FLOW_INCIDENTS,
    "wellbeing_overlap_audit": WELLBEING_OVERLAP_AUDIT,
    "bonus_cost_by_month": BONUS_COST_BY_MONTH,
})

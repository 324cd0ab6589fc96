"""Jobs that write layers: silver, gold versions, route cache, bronze, exports, streams, refresh.

Each job writes under an output root (by default a fresh folder under the session's
checkpoint folder), logs its steps in ``<root>/pipeline_runs`` and returns what it
wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perkspark.operators import quality as Q
from perkspark.operators import reports as R
from perkspark.operators.audit import RunLog
from perkspark.operators.erasure import BY_ADDRESS, BY_EMPLOYEE, mark_erased
from perkspark.operators.gold import join_gold_employees
from perkspark.operators.history import STATE, benefit_changes
from perkspark.operators.notify import poll_notifications as _poll
from perkspark.operators.params import Params, apply_config_updates
from perkspark.operators.routes import refresh_route_cache as _refresh_cache
from perkspark.operators.silver import athlete_roster, merge_counts, merge_employees
from perkspark.operators.synth import generate_activities as _generate
from perkspark.operators.synth import replace_generated
from perkspark.plans.pipeline import RUN_AT, Pipeline
from perkspark.schemas import ACTIVITIES, EMPLOYEES, GOLD, ROUTE_CACHE
from perkspark.session import work_dir
from perkspark.sources import layers
from perkspark.sources.tables import Tables, table_path
from perkspark.streaming import jobs as S
from perkspark.streaming.common import file_stream


def _root(spark: SparkSession, out_root: str | None, name: str) -> str:
    return out_root or work_dir(spark, name)


# ---------------------------------------------------------------- silver

def build_silver_employees_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                               run_at: dt.datetime = RUN_AT, skip_lookups: bool = False,
                               dry_run: bool = False, log: RunLog | None = None) -> DataFrame:
    """Write the employees snapshot (schema included) and the extended route cache."""
    root = _root(spark, out_root, "silver")
    log = log or RunLog(spark, f"{root}/pipeline_runs", "etl_silver")
    p = Pipeline(spark, data_dir, run_at=run_at, skip_lookups=skip_lookups)
    start = run_at
    if p.tables.raw_rh.isEmpty():
        log.log("build_silver", "FAILED", start, 0, "no HR rows to clean")
        raise ValueError("raw_rh is empty: nothing to build the employees table from")
    if dry_run:
        log.log("build_silver", "SKIPPED", start, 0, metadata={"dry_run": True})
        return p.employees
    n = layers.write_layer(p.employees, f"{root}/employees")
    written = layers.read_layer(spark, f"{root}/employees", schema=EMPLOYEES)
    if not skip_lookups:
        cache = _refresh_cache(written, p.tables.gmaps_cache, p.tables.routes, p.params.adresse_bureau, run_at)
        layers.write_layer(cache, f"{root}/gmaps_cache")
    log.log("build_silver", "SUCCESS", start, n, metadata={"skip_lookups": skip_lookups})
    return written


def refresh_route_cache_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            run_at: dt.datetime = RUN_AT) -> DataFrame:
    """The cache with the provider's answers for missing trips, written to a new location."""
    root = _root(spark, out_root, "route-cache")
    p = Pipeline(spark, data_dir, run_at=run_at, skip_lookups=True)
    cache = _refresh_cache(p.employees, p.tables.gmaps_cache, p.tables.routes, p.params.adresse_bureau, run_at)
    layers.write_layer(cache, f"{root}/gmaps_cache")
    return layers.read_layer(spark, f"{root}/gmaps_cache", schema=ROUTE_CACHE)


def merge_employee_updates_job(target: DataFrame, source: DataFrame, out_path: str, merged_at: dt.datetime,
                               dry_run: bool = False) -> dict:
    """Upsert ``source`` into ``target`` and write the result to ``out_path`` (a new location)."""
    counts = merge_counts(target, source).first().asDict()
    if dry_run:
        return {"nb_inserted": 0, "nb_updated": 0}
    layers.write_layer(merge_employees(target, source, merged_at), out_path)
    return counts


def update_parameters_job(config: DataFrame, updates: DataFrame, out_path: str, at: dt.datetime,
                          seed_only: bool = False) -> DataFrame:
    """Write the updated config table to ``out_path`` (never over the table it reads)."""
    layers.write_layer(apply_config_updates(config, updates, at, seed_only), out_path)
    return config.sparkSession.read.parquet(out_path)


# ---------------------------------------------------------------- gold

def compute_benefits_gold_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                              run_at: dt.datetime = RUN_AT, params: Params | None = None,
                              anchor: dt.datetime | None = None, employees: DataFrame | None = None,
                              log: RunLog | None = None) -> DataFrame:
    """Write this parameter version's gold rows; other versions of the table stay as they are."""
    root = _root(spark, out_root, "gold")
    log = log or RunLog(spark, f"{root}/pipeline_runs", "etl_gold")
    p = Pipeline(spark, data_dir, run_at=run_at, params=params, anchor=anchor)
    emp = employees if employees is not None else p.employees
    if emp.isEmpty() or p.activities.isEmpty():
        log.log("compute_gold", "FAILED", run_at, 0, "employees or activities are empty")
        raise ValueError("employees and activities must not be empty")
    from perkspark.operators.gold import compute_benefits
    gold = compute_benefits(emp, p.activities, p.params, p.run_date, run_at, anchor)
    n = layers.write_gold_version(gold, f"{root}/avantages_calcules")
    log.log("compute_gold", "SUCCESS", run_at, n, metadata={"params_version": p.params.params_version})
    return read_gold_version(spark, f"{root}/avantages_calcules", p.params.params_version)


def read_gold_version(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    g = spark.read.schema(GOLD).parquet(path)
    if version is not None:
        g = g.where(F.col("params_version") == version)
    return g.select(GOLD.fieldNames())


def gold_version_history_job(spark: SparkSession, data_dir: str, param_sets: list[Params],
                             out_root: str | None = None, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Write gold for each parameter set in turn; return every stored version."""
    root = _root(spark, out_root, "gold-versions")
    for params in param_sets:
        compute_benefits_gold_job(spark, data_dir, root, run_at, params=params)
    g = spark.read.schema(GOLD).parquet(f"{root}/avantages_calcules")
    return g.select("params_version", *[c for c in GOLD.fieldNames() if c != "params_version"])


def write_benefits(p: Pipeline, path: str) -> DataFrame:
    """Write what each employee gets, with the values it rests on, and read it back."""
    layers.write_layer(p.benefits.select(STATE), path)
    return layers.read_layer(p.spark, path)


def restate_benefits_job(earlier: DataFrame, p: Pipeline, out_root: str | None = None,
                         log: RunLog | None = None) -> DataFrame:
    """Recompute the benefits after a correction of the source data; return what changed since ``earlier``.

    The new state goes to a place of its own, so that both can be read afterwards.
    """
    root = _root(p.spark, out_root, "restated-benefits")
    log = log or RunLog(p.spark, f"{root}/pipeline_runs", "restate_benefits")
    now = write_benefits(p, f"{root}/benefits-{p.run_at:%Y%m%dT%H%M%S}-{log.run_id}")
    changes = f"{root}/changes-{log.run_id}"
    n = layers.write_layer(benefit_changes(earlier, now), changes)
    log.log("restate_benefits", "SUCCESS", p.run_at, n)
    return layers.read_layer(p.spark, changes)


# ---------------------------------------------------------------- erasure

def erase_employees_job(spark: SparkSession, data_dir: str, employee_ids: tuple[str, ...] = ("4242",),
                        out_root: str | None = None, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Write the six tables that hold people without the given ones; return each table's row counts.

    The tables go to a new folder under ``tables``, laid out like ``data_dir``; the input stays as it is.
    """
    root = _root(spark, out_root, "erasure")
    log = RunLog(spark, f"{root}/pipeline_runs", "erase_employees")
    t = Tables(spark, data_dir)
    names = [*BY_EMPLOYEE, *BY_ADDRESS]
    counts = []
    for name, marked in mark_erased({n: getattr(t, n) for n in names}, list(employee_ids)).items():
        seen = Observation()
        marked = marked.observe(seen, F.count(F.lit(1)).alias("all"), F.count_if("erased").alias("gone"))
        marked.where("not erased").drop("erased").write.parquet(table_path(f"{root}/tables-{log.run_id}", name))
        n, gone = (seen.get.get(k) or 0 for k in ("all", "gone"))
        counts.append((name, n, gone, n - gone))
    log.log("erase_employees", "SUCCESS", run_at, sum(c[2] for c in counts), metadata={c[0]: c[2] for c in counts})
    return spark.createDataFrame(counts, "table_nom string, nb_lignes bigint, nb_effacees bigint, nb_restantes bigint")


# ---------------------------------------------------------------- bronze, exports

def snapshot_bronze_activities_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                                   mode: str = "overwrite") -> DataFrame:
    root = _root(spark, out_root, "bronze")
    layers.snapshot_bronze_activities(Tables(spark, data_dir).strava_activities, f"{root}/strava_activities", mode)
    return spark.read.parquet(f"{root}/strava_activities").select(*ACTIVITIES.fieldNames(), "mois")


def bi_datasets(p: Pipeline) -> dict[str, DataFrame]:
    """The seven BI datasets by export name."""
    t = p.tables
    return {
        "vue_globale": R.bu_overview(p.benefits),
        "primes_sportives": p.bonus_detail,
        "journees_bienetre": R.wellbeing_detail(p.benefits),
        "activites_sportives": p.monthly,
        "anomalies_qualite": R.quality_history(t.data_quality_results),
        "config_params": R.config_listing(t.config),
        "pipeline_logs": R.recent_runs(t.pipeline_runs),
    }


def export_bi_datasets_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                           run_at: dt.datetime = RUN_AT, pipeline: Pipeline | None = None,
                           log: RunLog | None = None) -> DataFrame:
    """CSV files of the seven datasets under ``<root>/exports/<dataset>``; one count row each."""
    root = _root(spark, out_root, "exports")
    log = log or RunLog(spark, f"{root}/pipeline_runs", "export_tableau")
    p = pipeline or Pipeline(spark, data_dir, run_at=run_at)
    # the seven datasets share the employees and benefits rows: build them once for this job
    shared = [p.employees.persist(), p.benefits.persist()]
    try:
        counts = layers.export_csv(bi_datasets(p), f"{root}/exports")
    finally:
        for df in shared:
            df.unpersist()
    log.log("export_csv", "SUCCESS", run_at, len(counts), metadata=counts)
    return spark.createDataFrame(list(counts.items()), "dataset string, nb_lignes bigint")


# ---------------------------------------------------------------- generator

def generate_activities_job(spark: SparkSession, data_dir: str, out_root: str | None = None, year: int = 2025,
                            seed: int = 42, purge: bool = True, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Generate a year of activities, replace earlier generated rows, log seed and athletes."""
    root = _root(spark, out_root, "generate")
    t = Tables(spark, data_dir)
    roster = athlete_roster(t.raw_sport, t.raw_rh)
    kept = replace_generated(t.strava_activities, t.strava_activities.limit(0), purge)
    gen = _generate(roster, year, seed, id_base=(kept.agg(F.max("id")).first()[0] or 0) + 1)
    table = replace_generated(t.strava_activities, gen, purge)
    n = layers.write_layer(table, f"{root}/strava_activities")
    log = RunLog(spark, f"{root}/pipeline_runs", "generate_activities")
    log.log("generate", "SUCCESS", run_at, n,
            metadata={"seed": seed, "nb_athletes": roster.select("id_salarie").distinct().count(),
                      "dry_run": False})
    return gen


# ---------------------------------------------------------------- streams

def _stream_root(spark, out_root, name):
    root = _root(spark, out_root, name)
    return root, f"{root}/_checkpoint"


def stream_activity_intake_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    from perkspark.schemas import SUBMISSIONS
    root, ck = _stream_root(spark, out_root, "intake")
    posts = file_stream(spark, table_path(data_dir, "submissions"), SUBMISSIONS)
    S.stream_activity_intake(posts, f"{root}/activities", f"{root}/quarantine", ck).awaitTermination()
    return S.read_intake(spark, f"{root}/activities")


def stream_bronze_activities_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root, ck = _stream_root(spark, out_root, "bronze-stream")
    acts = file_stream(spark, table_path(data_dir, "strava_activities"), ACTIVITIES)
    S.stream_bronze_activities(acts, f"{root}/bronze", ck).awaitTermination()
    return spark.read.parquet(f"{root}/bronze").select(*ACTIVITIES.fieldNames(), "mois")


def stream_notifications_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root, ck = _stream_root(spark, out_root, "outbox")
    p = Pipeline(spark, data_dir)
    acts = file_stream(spark, table_path(data_dir, "strava_activities"), ACTIVITIES)
    S.stream_notifications(acts, p.employees, f"{root}/outbox", ck).awaitTermination()
    return S.read_outbox(spark, f"{root}/outbox")


def stream_monthly_activity_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root, ck = _stream_root(spark, out_root, "monthly-stream")
    acts = file_stream(spark, table_path(data_dir, "strava_activities"), ACTIVITIES)
    S.stream_monthly_groups(acts, f"{root}/groups", ck).awaitTermination()
    return S.monthly_from_stream(spark, f"{root}/groups", Pipeline(spark, data_dir).employees)


def stream_trailing_counts_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root, ck = _stream_root(spark, out_root, "trailing-stream")
    p = Pipeline(spark, data_dir)
    acts = file_stream(spark, table_path(data_dir, "strava_activities"), ACTIVITIES)
    S.stream_trailing_store(acts, f"{root}/store", ck).awaitTermination()
    return S.trailing_from_store(spark, f"{root}/store", p.params.fenetre_activites_j)


def stream_activity_quality_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root, ck = _stream_root(spark, out_root, "quality-stream")
    acts = file_stream(spark, table_path(data_dir, "strava_activities"), ACTIVITIES)
    S.stream_activity_quality_state(acts, f"{root}/state", ck).awaitTermination()
    return S.quality_from_state(spark, f"{root}/state", Pipeline(spark, data_dir).employees)


# ---------------------------------------------------------------- nightly refresh

NIGHTLY_STEPS = ["silver", "gold", "quality", "notify", "export"]


def nightly_benefits_refresh_job(spark: SparkSession, data_dir: str, out_root: str | None = None,
                                 run_at: dt.datetime = RUN_AT, fail_fast: bool = False,
                                 run_id: str | None = None, alert=None) -> DataFrame:
    """Silver, gold, quality, notify and export in order, each step logged under one run id.

    Each layer is written before the next step reads it. A step whose output is
    already marked done under this run id is not written again on a rerun. ``alert``
    is called with the failed steps when any step fails.
    """
    root = _root(spark, out_root, "nightly")
    log = RunLog(spark, f"{root}/pipeline_runs", "pipeline_complet", run_id=run_id)
    done_dir = f"{root}/_done/{log.run_id}"
    results: dict[str, tuple[str, int | None]] = {}
    stop = False

    def finished(step):
        return layers.path_exists(spark, f"{done_dir}/{step}")

    def mark(step, rows, ok):
        layers.write_marker(spark, f"{done_dir}/{step}", f"{rows}|{'SUCCESS' if ok else 'FAILED'}")

    def recorded(step):
        rows, status = layers.read_marker(spark, f"{done_dir}/{step}").split("|")
        return status, int(rows)

    def step(name, fn):
        nonlocal stop
        if stop:
            results[name] = ("SKIPPED", None)
            log.log(name, "SKIPPED", run_at)
            return
        if finished(name):
            # written in an earlier attempt of this run: report it, do not write again
            results[name] = recorded(name)
            if results[name][0] == "FAILED" and fail_fast:
                stop = True
            return
        try:
            ok, rows = fn()
        except Exception as e:
            results[name] = ("FAILED", None)
            log.log(name, "FAILED", run_at, None, str(e))
            stop = True
            return
        results[name] = ("SUCCESS" if ok else "FAILED", rows)
        log.log(name, results[name][0], run_at, rows)
        mark(name, rows, ok)
        if not ok and fail_fast:
            stop = True

    def silver():
        p = Pipeline(spark, data_dir, run_at=run_at)
        if p.tables.raw_rh.isEmpty():
            raise ValueError("raw_rh is empty: nothing to build the employees table from")
        n = layers.write_layer(p.employees, f"{root}/employees")
        cache = _refresh_cache(employees(), p.tables.gmaps_cache, p.tables.routes, p.params.adresse_bureau, run_at)
        layers.write_layer(cache, f"{root}/gmaps_cache")
        return True, n

    def employees():
        return layers.read_layer(spark, f"{root}/employees", schema=EMPLOYEES)

    def gold():
        p = Pipeline(spark, data_dir, run_at=run_at)
        from perkspark.operators.gold import compute_benefits
        if employees().isEmpty() or p.activities.isEmpty():
            raise ValueError("employees and activities must not be empty")
        g = compute_benefits(employees(), p.activities, p.params, p.run_date, run_at)
        return True, layers.write_gold_version(g, f"{root}/avantages_calcules")

    def gold_table():
        p = Pipeline(spark, data_dir, run_at=run_at)
        return read_gold_version(spark, f"{root}/avantages_calcules", p.params.params_version)

    def quality():
        p = Pipeline(spark, data_dir, run_at=run_at)
        res = Q.run_quality_suite("all", p.params, log.run_id, run_at, employees=employees(),
                                  activities=p.activities, gold=gold_table(), keep_order=True)
        # A rerun replaces this run's partition, so a stop before the step is marked repeats no row.
        n = layers.write_layer(res.drop("ordre"), f"{root}/data_quality_results", partition_by=["run_id"],
                               dynamic_partitions=True)
        # The verdict comes from the stored results, so that no rule is evaluated twice.
        stored = layers.read_layer(spark, f"{root}/data_quality_results").where(F.col("run_id") == log.run_id)
        gate = Q.quality_gate(stored).first()
        return bool(gate["pipeline_ok"]), n

    def notify():
        p = Pipeline(spark, data_dir, run_at=run_at)
        notes = _poll(p.activities, employees(), run_at)
        return True, layers.write_layer(notes, f"{root}/notifications")

    def export():
        p = Pipeline(spark, data_dir, run_at=run_at, employees=employees(),
                     benefits=join_gold_employees(gold_table(), employees()))
        counts = layers.export_csv(bi_datasets(p), f"{root}/exports")
        return True, len(counts)

    for name, fn in zip(NIGHTLY_STEPS, [silver, gold, quality, notify, export]):
        step(name, fn)
    failed = [s for s, (st, _) in results.items() if st == "FAILED"]
    if failed and alert is not None:
        alert(failed)
    return spark.createDataFrame([(s, st, n) for s, (st, n) in results.items()],
                                 "etape string, statut string, nb_lignes bigint")


# ---------------------------------------------------------------- landing and appends

def land_workbooks_job(spark: SparkSession, folder: str, out_root: str, inserted_at: dt.datetime,
                       kinds: tuple[str, ...] = ("rh", "sport"), dry_run: bool = False) -> dict[str, int]:
    """Replace raw_rh and/or raw_sport with the rows of a folder of workbooks.

    Ids are new, in file then row order; ``source_file`` and ``inserted_at`` are
    stamped. A dry run reads the workbooks and writes nothing (counts are 0).
    """
    from perkspark.sources.workbooks import land_raw, read_workbooks
    rows = read_workbooks(spark, folder)
    counts = {}
    for kind in kinds:
        table = "raw_rh" if kind == "rh" else "raw_sport"
        counts[table] = 0 if dry_run else layers.write_layer(land_raw(rows, kind, inserted_at),
                                                             f"{out_root}/{table}")
    return counts


def append_activities_job(new: DataFrame, table_path: str, arrived_at: dt.datetime,
                          purge_generated_into: str | None = None, dry_run: bool = False) -> int:
    """Append activity rows to a month-partitioned table; returns the rows appended.

    Missing ``source`` defaults to ``generator`` and missing ``created_at`` to
    ``arrived_at``. With ``purge_generated_into`` the earlier generator rows are
    dropped first and the whole table is written to that new folder (never over the
    table it reads). Empty input or a dry run writes nothing and returns 0.
    """
    if dry_run or new.isEmpty():
        return 0
    rows = new.withColumns({
        "source": F.coalesce(F.col("source"), F.lit("generator")),
        "created_at": F.coalesce(F.col("created_at"), F.lit(arrived_at).cast("timestamp_ntz")),
    }).select(ACTIVITIES.fieldNames())
    month = F.trunc(F.col("date_debut").cast("date"), "month")
    if purge_generated_into:
        existing = new.sparkSession.read.parquet(table_path).select(ACTIVITIES.fieldNames())
        table = replace_generated(existing, rows, purge=True).withColumn("mois", month)
        layers.write_layer(table, purge_generated_into, partition_by=["mois"])
        return rows.count()
    return layers.write_layer(rows.withColumn("mois", month), table_path, mode="append", partition_by=["mois"])


# ---------------------------------------------------------------- quality and config

def run_quality_suite_job(spark: SparkSession, data_dir: str, out_root: str | None = None, suite: str = "all",
                          run_id: str | None = None, run_at: dt.datetime = RUN_AT,
                          fail_fast: bool = False) -> tuple[DataFrame, bool]:
    """Evaluate a suite, append its results (both counts) to the history, log the run.

    Returns the stored results and the gate's ``pipeline_ok``.
    """
    import uuid
    root = _root(spark, out_root, "quality")
    run_id = run_id or str(uuid.uuid4())
    p = Pipeline(spark, data_dir, run_at=run_at)
    res = Q.run_quality_suite(suite, p.params, run_id, run_at, employees=p.employees, activities=p.activities,
                              gold=p.gold, keep_order=True)
    n = Q.persist_quality_results(res, f"{root}/data_quality_results")
    stored = spark.read.parquet(f"{root}/data_quality_results").where(F.col("run_id") == run_id)
    order = spark.createDataFrame([(r.name, o) for o, r in Q.suite_rules(suite)], "regle string, ordre int")
    gate = Q.quality_gate(stored.join(order, "regle"), fail_fast).first()
    log = RunLog(spark, f"{root}/pipeline_runs", "quality_check", run_id=run_id)
    log.log("scan", "SUCCESS" if gate["pipeline_ok"] else "FAILED", run_at, n,
            metadata={"suite": suite, "pipeline_ok": bool(gate["pipeline_ok"]), "verdict": gate["verdict"]})
    return stored, bool(gate["pipeline_ok"])


def seed_config_job(config: DataFrame, out_path: str, at: dt.datetime) -> DataFrame:
    """Add the default parameter keys the config lacks; present keys stay unchanged."""
    from perkspark.operators.params import default_config_rows
    return update_parameters_job(config, default_config_rows(config.sparkSession), out_path, at, seed_only=True)

"""Layer writes, upserts, versions, exports, workbooks, the generator and the nightly refresh."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perkspark.operators import reports as R
from perkspark.operators.gold import compute_benefits
from perkspark.operators.params import apply_config_updates, read_params
from perkspark.operators.silver import athlete_roster, merge_employees
from perkspark.operators.synth import generate_activities
from perkspark.plans import jobs as J
from perkspark.plans.incremental import IncrementalGold
from perkspark.plans.pipeline import RUN_AT, Pipeline
from perkspark.schemas import ACTIVITIES
from perkspark.sources import layers
from perkspark.sources import workbooks as W
from perkspark.streaming.jobs import stream_bronze_activities

from conftest import sf


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_laws(spark):
    p = Pipeline(spark, sf("sf0.001"))
    emp = p.employees
    half = emp.where(F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    at = dt.datetime(2026, 2, 1)
    merged = merge_employees(half, emp, at)
    assert merged.count() == merged.select("id").distinct().count() == emp.count()
    again = merge_employees(merged, emp, dt.datetime(2026, 3, 1))
    assert same(again.drop("updated_at"), merged.drop("updated_at"))
    assert same(merge_employees(half, emp.limit(0), at), half)


def test_config_updates_and_seeding(spark):
    cfg = Pipeline(spark, sf("sf0.001")).tables.config
    t = dt.datetime(2026, 1, 12)
    upd = spark.createDataFrame([("taux_prime", "0.06"), ("plafond_prime", "2000")], "cle string, valeur string")
    out = {r["cle"]: r for r in apply_config_updates(cfg, upd, t).collect()}
    assert out["taux_prime"]["valeur"] == "0.06" and out["taux_prime"]["updated_at"] == t
    assert out["taux_prime"]["description"] is not None
    assert out["plafond_prime"]["description"] is None
    seeded = {r["cle"]: r for r in apply_config_updates(cfg, upd, t, seed_only=True).collect()}
    assert seeded["taux_prime"]["valeur"] == "0.05" and seeded["plafond_prime"]["valeur"] == "2000"
    assert read_params(cfg).taux_prime == Decimal("0.05")


def test_gold_versions_side_by_side(spark, scratch):
    d = sf("sf0.001")
    base = read_params(Pipeline(spark, d).tables.config)
    six = base.with_(taux_prime=Decimal("0.06"), params_version="v6")
    J.compute_benefits_gold_job(spark, d, scratch, params=base)
    first = J.read_gold_version(spark, f"{scratch}/avantages_calcules", base.params_version)
    first_rows = first.collect()
    J.compute_benefits_gold_job(spark, d, scratch, params=six)
    J.compute_benefits_gold_job(spark, d, scratch, params=base)
    again = J.read_gold_version(spark, f"{scratch}/avantages_calcules", base.params_version)
    assert sorted(first_rows) == sorted(again.collect())
    v6 = J.read_gold_version(spark, f"{scratch}/avantages_calcules", "v6")
    assert same(v6, Pipeline(spark, d, params=six).gold)
    runs = spark.read.parquet(f"{scratch}/pipeline_runs")
    assert runs.where(F.col("statut") == "SUCCESS").count() == 3


def test_incremental_refresh_matches_full_rebuild(spark, scratch):
    p = Pipeline(spark, sf("sf0.001"))
    acts = p.activities
    inc = IncrementalGold(spark, scratch, p.employees, p.params, RUN_AT)
    months = sorted(r[0] for r in acts.select(F.trunc(F.col("created_at").cast("date"), "month")).distinct().collect()
                    if r[0] is not None)[:3]
    seen = acts.limit(0)
    for m in months:
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        batch = acts.where((F.col("created_at") >= F.lit(m)) & (F.col("created_at") < F.lit(nxt)))
        seen = seen.unionByName(batch)
        got = inc.refresh(batch, m.isoformat())
        want = compute_benefits(p.employees, seen, p.params, RUN_AT.date(), RUN_AT)
        assert same(got, want)
    before = inc.gold().collect()
    inc.refresh(acts, months[-1].isoformat())
    assert sorted(before) == sorted(inc.gold().collect())


def test_incremental_refresh_builds_the_employees_once(spark, scratch):
    builds = spark.sparkContext.accumulator(0)

    def built(rows):
        builds.add(1)
        yield from rows

    p = Pipeline(spark, sf("sf0.001"))
    people = p.employees.coalesce(1)
    counted = people.select("id", "salaire_brut", "eligible_prime").mapInArrow(
        built, "id string, salaire_brut decimal(12,2), eligible_prime boolean")
    inc = IncrementalGold(spark, scratch, counted, p.params, RUN_AT)
    for key, rows in {"even": p.activities.where("id % 2 = 0"), "odd": p.activities.where("id % 2 = 1")}.items():
        inc.refresh(rows, key)
    assert builds.value == 1
    assert same(inc.gold(), p.gold)


def test_bronze_snapshot_keeps_old_on_empty_input(spark, scratch):
    acts = Pipeline(spark, sf("sf0.001")).activities
    path = f"{scratch}/bronze"
    n = layers.snapshot_bronze_activities(acts, path)
    assert n == acts.count()
    assert layers.snapshot_bronze_activities(acts.limit(0), path) == 0
    back = spark.read.parquet(path)
    assert same(back.select(ACTIVITIES.fieldNames()), acts)
    assert back.where(F.col("mois") != F.trunc(F.col("date_debut").cast("date"), "month")).count() == 0


def writers(spark, path):
    """How many tasks wrote the files of a folder."""
    return spark.read.parquet(path).select(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).distinct().count()


@pytest.fixture()
def one_large_file(spark, scratch):
    """One file of activities, read while Spark may not merge small parts into one."""
    path, name = f"{scratch}/source", "spark.sql.adaptive.coalescePartitions.enabled"
    Pipeline(spark, sf("sf0.001")).activities.coalesce(1).write.parquet(path)
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield path
    spark.conf.set(name, before)


def test_snapshot_of_one_large_file_is_written_by_several_tasks(spark, scratch, one_large_file):
    layers.snapshot_bronze_activities(spark.read.schema(ACTIVITIES).parquet(one_large_file), f"{scratch}/bronze")
    assert writers(spark, f"{scratch}/bronze") > 1


def test_stream_of_one_large_file_is_written_by_several_tasks(spark, scratch, one_large_file):
    arriving = spark.readStream.schema(ACTIVITIES).parquet(one_large_file)
    stream_bronze_activities(arriving, f"{scratch}/landed", f"{scratch}/checkpoint").awaitTermination()
    assert writers(spark, f"{scratch}/landed") > 1


def test_export_files_have_bom_and_read_back(spark, scratch):
    p = Pipeline(spark, sf("sf0.001"))
    sets = J.bi_datasets(p)
    counts = layers.export_csv(sets, scratch)
    assert set(counts) == {"vue_globale", "primes_sportives", "journees_bienetre", "activites_sportives",
                           "anomalies_qualite", "config_params", "pipeline_logs"}
    for name, df in sets.items():
        folder = f"{scratch}/{name}"
        parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
        assert parts
        for f in parts:
            with open(f"{folder}/{f}", "rb") as fh:
                assert fh.read(3) == b"\xef\xbb\xbf"
        back = layers.read_csv_export(spark, folder, df.schema)
        assert back.count() == counts[name] == df.count()
    cfg = layers.read_csv_export(spark, f"{scratch}/config_params", sets["config_params"].schema)
    assert same(cfg, sets["config_params"])


def test_workbook_round_trip(spark, scratch):
    d = sf("sf0.001")
    t = Pipeline(spark, d).tables
    W.write_workbooks(t.raw_rh, scratch, "source_file", "id", W.RH_COLUMNS, W.RH_HEADERS).collect()
    W.write_workbooks(t.raw_sport, scratch, "source_file", "id", W.SPORT_COLUMNS, W.SPORT_HEADERS).collect()
    rows = W.read_workbooks(spark, scratch)
    for kind, raw, cols in (("rh", t.raw_rh, W.RH_COLUMNS), ("sport", t.raw_sport, W.SPORT_COLUMNS)):
        got = rows.where(F.col("kind") == kind)
        for c in cols:
            a = got.where(F.col(c).isNotNull()).select(c)
            b = raw.where(F.col(c).isNotNull() & (F.col(c) != "")).select(c)
            assert same(a, b), c
    landed = W.land_raw(rows, "sport", dt.datetime(2026, 1, 1))
    ids = [r["id"] for r in landed.orderBy("source_file", "id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_long_workbooks_are_split_and_read_as_one(spark, scratch):
    rh = Pipeline(spark, sf("sf0.001")).tables.raw_rh
    written = W.write_workbooks(rh, scratch, "source_file", "id", W.RH_COLUMNS, W.RH_HEADERS, max_rows=20).collect()
    assert max(r["rows"] for r in written) == 20 and sum(r["rows"] for r in written) == rh.count()
    assert len({r["file"] for r in written}) == len(written)
    want = {}
    for r in rh.orderBy("id").collect():
        want.setdefault(r["source_file"], []).append(tuple(r[c] or None for c in W.RH_COLUMNS))
    want = {(f, n): v for f, rows in want.items() for n, v in enumerate(rows, 1) if any(v)}
    got = {(r["source_file"], r["row_number"]): tuple(r[c] for c in W.RH_COLUMNS) for r in W.read_workbooks(spark, scratch).collect()}
    assert got == want


def test_workbook_header_aliases_and_errors():
    import pytest
    assert W.resolve_headers(["Matricule", "Pratique d’un sport "], ["id_salarie"])["id_salarie"] == 0
    assert W.normalize_header(" Prénom ") == "prenom"
    with pytest.raises(ValueError):
        W.resolve_headers(["Nom"], ["id_salarie"])


def test_generator_ignores_partitioning(spark):
    t = Pipeline(spark, sf("sf0.001")).tables
    roster = athlete_roster(t.raw_sport, t.raw_rh)
    a = generate_activities(roster, 2025, 11)
    b = generate_activities(roster.repartition(5), 2025, 11)
    assert same(a, b)
    assert a.count() == a.select("id").distinct().count()
    per = a.groupBy("id").count().agg(F.max("count")).first()[0]
    assert per == 1
    assert a.where(F.year("date_debut") != 2025).count() == 0
    esc = a.where(F.lower(F.trim("sport_type")) == "escalade")
    assert esc.where(F.col("distance_m").isNotNull()).count() == 0
    run = a.where(F.lower(F.trim("sport_type")).isin("running", "runing"))
    bad = run.where((F.col("distance_m") < 3000) | (F.col("distance_m") > 18000)
                    | (F.col("duree_s") < 1080) | (F.col("duree_s") > 5400))
    assert bad.count() == 0


def test_approximate_aggregates_within_bounds(spark):
    acts = Pipeline(spark, sf("sf0.01")).activities
    est = R.approx_athletes_per_sport(acts)
    exact = acts.dropDuplicates(["id"]).groupBy("sport_type").agg(F.count_distinct("employee_id").alias("x"))
    j = est.join(exact, "sport_type")
    assert j.where(F.abs(F.col("nb_athletes_estime") - F.col("x")) > 0.05 * F.col("x")).count() == 0
    q = R.duration_quantiles_by_sport(acts).collect()
    durations = acts.dropDuplicates(["id"]).where(F.col("duree_s").isNotNull())
    for row in q[:5]:
        vals = sorted(r[0] for r in durations.where(F.col("sport_type") == row["sport_type"]).select("duree_s").collect())
        n = len(vals)
        for qq, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            below = sum(1 for x in vals if x < v) / n
            at_or_below = sum(1 for x in vals if x <= v) / n
            assert v in vals and below <= qq + 0.01 and at_or_below >= qq - 0.01


def test_sample_is_distinct_and_reproducible(spark):
    acts = Pipeline(spark, sf("sf0.001")).activities
    a = R.sample_activities(acts, 100, 3)
    b = R.sample_activities(acts.repartition(7), 100, 3)
    assert a.count() == 100 == a.select("id").distinct().count()
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    assert R.sample_activities(acts, 2_000_000, 3).count() == acts.select("id").distinct().count()


def test_nightly_refresh_statuses_and_rerun(spark, scratch):
    d = sf("sf0.001")
    out = {r["etape"]: r for r in J.nightly_benefits_refresh_job(spark, d, scratch, run_id="r1").collect()}
    assert [out[s]["statut"] for s in ("silver", "gold", "notify")] == ["SUCCESS"] * 3
    assert out["silver"]["nb_lignes"] == Pipeline(spark, d).employees.count()
    runs = spark.read.parquet(f"{scratch}/pipeline_runs").count()
    again = {r["etape"]: r for r in J.nightly_benefits_refresh_job(spark, d, scratch, run_id="r1").collect()}
    assert again["silver"]["nb_lignes"] == out["silver"]["nb_lignes"]
    new_runs = spark.read.parquet(f"{scratch}/pipeline_runs").count()
    assert new_runs == runs
    assert {k: (v["statut"], v["nb_lignes"]) for k, v in again.items()} == {
        k: (v["statut"], v["nb_lignes"]) for k, v in out.items()}
    assert spark.read.parquet(f"{scratch}/data_quality_results").count() == 11


def test_append_and_land(spark, scratch):
    acts = Pipeline(spark, sf("sf0.001")).activities
    t = dt.datetime(2026, 1, 1)
    path = f"{scratch}/acts"
    n = J.append_activities_job(acts.withColumn("source", F.lit(None).cast("string")), path, t)
    assert n == acts.count()
    assert J.append_activities_job(acts.limit(0), path, t) == 0
    assert J.append_activities_job(acts, path, t, dry_run=True) == 0
    back = spark.read.parquet(path)
    assert back.where(F.col("source") != "generator").count() == 0
    purged = f"{scratch}/acts2"
    J.append_activities_job(acts.limit(5), path, t, purge_generated_into=purged)
    assert spark.read.parquet(purged).count() == 5

    wb = f"{scratch}/wb"
    W.write_workbooks(Pipeline(spark, sf("sf0.001")).tables.raw_sport, wb, "source_file", "id",
                      W.SPORT_COLUMNS, W.SPORT_HEADERS).collect()
    assert J.land_workbooks_job(spark, wb, f"{scratch}/raw", t, kinds=("sport",), dry_run=True) == {"raw_sport": 0}
    got = J.land_workbooks_job(spark, wb, f"{scratch}/raw", t, kinds=("sport",))
    assert got["raw_sport"] == spark.read.parquet(f"{scratch}/raw/raw_sport").count() > 0
    import pytest
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        W.read_workbooks(spark, empty)


def test_quality_job_appends_history_and_reports_gate(spark, scratch):
    d = sf("sf0.001")
    stored, ok = J.run_quality_suite_job(spark, d, scratch, run_id="q1")
    assert stored.count() == 11 and stored.where(F.col("nb_total").isNull()).count() == 0
    again, _ = J.run_quality_suite_job(spark, d, scratch, run_id="q2")
    assert spark.read.parquet(f"{scratch}/data_quality_results").count() == 22
    blocked = stored.where((F.col("severite") == "BLOQUANT") & ~F.col("resultat")).count()
    assert ok == (blocked == 0)
    runs = spark.read.parquet(f"{scratch}/pipeline_runs")
    assert runs.count() == 2


def test_seeding_keeps_present_keys(spark, scratch):
    cfg = Pipeline(spark, sf("sf0.001")).tables.config
    out = {r["cle"]: r["valeur"] for r in J.seed_config_job(cfg, f"{scratch}/cfg", dt.datetime(2026, 1, 1)).collect()}
    given = {r["cle"]: r["valeur"] for r in cfg.collect()}
    assert all(out[k] == v for k, v in given.items())


def test_generated_values_stay_in_each_sports_range(spark):
    from perkspark.operators.synth import OTHER_SPORT_SECONDS, SPORT_RANGES, START_HOURS
    t = Pipeline(spark, sf("sf0.001")).tables
    rows = generate_activities(athlete_roster(t.raw_sport, t.raw_rh), 2025, 5).collect()
    assert rows
    for r in rows:
        d_lo, d_hi, s_lo, s_hi = SPORT_RANGES.get(r["sport_type"].strip().lower(),
                                                  (None, None, *OTHER_SPORT_SECONDS))
        assert s_lo <= r["duree_s"] <= s_hi
        if d_lo is None:
            assert r["distance_m"] is None
        else:
            assert d_lo <= r["distance_m"] <= d_hi and r["distance_m"] == int(r["distance_m"])
        assert r["date_debut"].hour in START_HOURS and r["date_debut"].year == 2025
        assert (r["date_fin"] - r["date_debut"]).total_seconds() == r["duree_s"]
        assert r["source"] == "generator"


def test_workbook_with_shared_strings_and_sparse_cells(spark, scratch):
    import io
    import zipfile
    # made-up sheet: header and two declarations, one cell missing, strings shared
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>Matricule</t></si><si><t>Sport</t></si><si><t>Judo</t></si></sst>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
             '<row r="2"><c r="A2"><v>10000001</v></c><c r="B2" t="s"><v>2</v></c></row>'
             '<row r="4"><c r="B4" t="inlineStr"><is><t>Voile</t></is></c></row>'
             '</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    with open(f"{scratch}/declarations_test.xlsx", "wb") as f:
        f.write(buf.getvalue())
    rows = {r["row_number"]: r for r in W.read_workbooks(spark, scratch).collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["kind"] == "sport" and rows[1]["id_salarie"] == "10000001" and rows[1]["pratique_sport"] == "Judo"
    assert rows[3]["id_salarie"] is None and rows[3]["pratique_sport"] == "Voile"
    assert rows[1]["source_file"] == "declarations_test.xlsx"


def test_nightly_verdict_reads_the_stored_rule_results(spark, scratch, monkeypatch):
    judged, gate = [], J.Q.quality_gate
    monkeypatch.setattr(J.Q, "quality_gate", lambda results, *rest: judged.append(results) or gate(results, *rest))
    J.nightly_benefits_refresh_job(spark, sf("sf0.001"), scratch)
    files = judged[0].inputFiles()
    assert files and all("/data_quality_results/" in f for f in files)

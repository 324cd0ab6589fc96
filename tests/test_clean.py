"""Normalisers of the HR and declaration cells, on small frames."""

import datetime as dt
from decimal import Decimal

import pytest

from perkspark.functions import clean as C


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_normalize_id(spark):
    vals = ["59019.0", "59019", "007", "12.9", "1e3", "12d", "A7", "NaN", None, "nan", "", " 10000749 ",
            "1.0000749E+07", "010000749", "EXT-12"]
    want = ["59019", "59019", "7", "12", "1000", "12d", "A7", None, None, None, None, "10000749",
            "10000749", "10000749", "EXT-12"]
    assert run(spark, C.normalize_id, vals) == want


def test_normalize_date(spark):
    vals = ["1990-07-06 00:00:00", "33060.0", None, "nan", "1000", "100000", "1001", "6/7/1990",
            "07/25/1990", "31/02/1990", "inconnu", "1990-07-06", "NaT"]
    want = [dt.date(1990, 7, 6), dt.date(1990, 7, 6), None, None, None, None, dt.date(1902, 9, 27),
            dt.date(1990, 7, 6), dt.date(1990, 7, 25), None, None, dt.date(1990, 7, 6), None]
    assert run(spark, C.normalize_date, vals) == want


def test_normalize_amount_and_days(spark):
    assert run(spark, C.normalize_amount, ["30940.0", None, "30940,5", "38 250", "38250.555", "nan", "-1.0"]) == [
        Decimal("30940.00"), None, None, None, Decimal("38250.56"), None, Decimal("-1.00")]
    assert run(spark, C.normalize_day_count, ["25", "25.0", "25.9", "nan", None, "abc"]) == [25, 25, 25, None, None, None]


def test_normalize_commute_mode(spark):
    vals = ["Marche/Running", "Vélo/Trottinette/Autres", "Transports en commun", "Véhicule thermique/électrique",
            "vehicule thermique/electrique", "Marche/Runing ", None, "", "Télétravail"]
    want = ["marche_running", "velo_trottinette", "transports_commun", "vehicule", "vehicule", "marche_running",
            None, None, None]
    assert run(spark, C.normalize_commute_mode, vals) == want


@pytest.mark.parametrize("raw,want", [
    ("Runing", "Running"), ("Running", "Running"), ("Randonnée", "Randonnée"), (None, None), ("nan", None),
    ("ski DE fond", "Ski de fond"), ("Randonnee", "Randonnee"), ("  tennis de table ", "Tennis de table"),
    ("ÉQUITATION", "Équitation"), ("None", None),
])
def test_normalize_sport(spark, raw, want):
    assert run(spark, C.normalize_sport, [raw]) == [want]


def test_null_tokens_are_case_insensitive(spark):
    vals = ["NaN", "NONE", " nat ", "\t", "x"]
    assert run(spark, C.null_if_token, vals) == [None, None, None, None, "x"]

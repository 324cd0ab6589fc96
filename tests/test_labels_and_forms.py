"""Display labels, messages and payloads, and form validation, on rows built here."""

import datetime as dt
import json

import pytest

from perkspark.functions import labels as L


@pytest.mark.parametrize("metres,label,feed", [
    (10800.0, "10,8 km", "10.8 km"), (10000.0, "10,0 km", "10.0 km"), (0.0, "", "—"), (None, "", "—"),
    (10850.0, "10,9 km", "10.9 km"), (-1500.0, "", "-1.5 km")])
def test_distance_labels(spark, metres, label, feed):
    r = spark.createDataFrame([(metres,)], "d double").select(L.distance_label("d"), L.feed_distance("d")).first()
    assert (r[0], r[1]) == (label, feed)


@pytest.mark.parametrize("secs,label,feed", [
    (2760, "46 min", "46min"), (5400, "1h 30min", "1h30"), (3600, "1h", "1h00"), (3900, "1h 05min", "1h05"),
    (None, "?", "—"), (0, "?", "—"), (59, "0 min", "0min")])
def test_duration_labels(spark, secs, label, feed):
    r = spark.createDataFrame([(secs,)], "s int").select(L.duration_label("s"), L.feed_duration("s")).first()
    assert (r[0], r[1]) == (label, feed)

"""Commute distances: which trips need one, and answering them from cache or provider.

A trip is (home address, office address, travel mode) for walkers and cyclists
with a non-blank address. Trips are reduced to distinct route keys before any
lookup, so the provider is asked once per key whatever the number of employees
sharing it, and a key the cache holds is never asked again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkspark.functions.clean import strip
from perkspark.functions.routes import LOOKUP_MODES, route_key, route_mode


def commute_trips(employees: DataFrame, office: str | None,
                  mode_col: str = "mode_deplacement", address_col: str = "adresse_domicile") -> DataFrame:
    """Employees that need a distance, with ``adresse_hash``, origin, destination and mode."""
    mode = route_mode(F.col(mode_col))
    addr = strip(address_col)
    return (employees
            .where(mode.isin(LOOKUP_MODES) & F.col(address_col).isNotNull() & (addr != ""))
            .withColumns({
                "mode": mode,
                "origin": addr,
                "destination": strip(F.lit(office)),
            })
            .withColumn("adresse_hash", route_key("origin", "destination", "mode")))


def distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per route key: smallest origin text and the number of employees sharing it."""
    return (trips.groupBy("adresse_hash")
            .agg(F.min("origin").alias("origin"), F.min("destination").alias("destination"),
                 F.min("mode").alias("mode"), F.count(F.lit(1)).alias("nb_salaries")))


def pending_route_lookups(employees: DataFrame, cache: DataFrame, office: str | None) -> DataFrame:
    """Distinct trips whose key is absent from the cache."""
    keys = distinct_trips(commute_trips(employees, office))
    return (keys.join(cache.select("adresse_hash"), "adresse_hash", "left_anti")
            .select("adresse_hash", "origin", "destination", "mode", "nb_salaries"))


def provider_answers(routes: DataFrame) -> DataFrame:
    """The route table keyed like the cache: one answer per key (km rounded half-up to 2 places).

    Repeated rows are copies; when spellings of one trip disagree, the smallest
    answer by (origin, destination, distance) is kept so that the choice is stable.
    """
    keyed = routes.withColumn("adresse_hash", route_key("origin", "destination", "mode"))
    best = (keyed.groupBy("adresse_hash")
            .agg(F.min(F.struct("origin", "destination", "distance_m", "lat", "lng")).alias("r")))
    return best.select(
        "adresse_hash",
        F.round(F.col("r.distance_m").cast("decimal(20,0)") / F.lit(1000), 2).cast("double").alias("distance_km"),
        F.col("r.lat").alias("lat"), F.col("r.lng").alias("lng"))


def new_cache_entries(pending: DataFrame, routes: DataFrame, at: dt.datetime) -> DataFrame:
    """Provider answers for pending keys, shaped as cache rows; misses give no row."""
    ans = provider_answers(routes)
    return (pending.join(ans, "adresse_hash", "inner")
            .select("adresse_hash", F.col("origin").alias("adresse_origine"),
                    F.col("destination").alias("adresse_dest"), "distance_km",
                    F.col("lat").alias("lat_origine"), F.col("lng").alias("lng_origine"),
                    F.col("mode").alias("mode_transport"),
                    F.lit(at).cast("timestamp_ntz").alias("cached_at")))


def refresh_route_cache(employees: DataFrame, cache: DataFrame, routes: DataFrame,
                        office: str | None, at: dt.datetime) -> DataFrame:
    """The cache unchanged plus answers for the keys it lacks (insert if absent).

    Write the result to a new location: it reads the cache it extends.
    """
    pending = pending_route_lookups(employees, cache, office)
    return cache.unionByName(new_cache_entries(pending, routes, at))


def attach_distances(employees: DataFrame, cache: DataFrame, routes: DataFrame | None,
                     office: str | None, mode_col: str = "mode_deplacement",
                     address_col: str = "adresse_domicile") -> DataFrame:
    """Add ``coords_lat``, ``coords_lng``, ``distance_bureau_km`` to every employee.

    A cache entry wins (its values as stored, even NULL); otherwise the provider
    table's answer; otherwise NULL. Employees that need no lookup get NULL.
    One pass over the employees: each row carries its route key, and rows that
    need no lookup carry a key that matches nothing and is spread by employee id,
    so they never gather in one join partition.
    """
    mode = route_mode(F.col(mode_col))
    addr = strip(address_col)
    needs = mode.isin(LOOKUP_MODES) & F.col(address_col).isNotNull() & (addr != "")
    key = F.when(needs, route_key(addr, strip(F.lit(office)), mode))
    e = employees.withColumn("_key", F.coalesce(key, F.concat(F.lit("-"), F.col("id"))))
    c = cache.select(F.col("adresse_hash").alias("_key"), F.col("distance_km").alias("c_km"),
                     F.col("lat_origine").alias("c_lat"), F.col("lng_origine").alias("c_lng"),
                     F.lit(True).alias("c_hit"))
    e = e.join(c, "_key", "left")
    hit = F.col("c_hit").isNotNull()
    if routes is not None:
        a = provider_answers(routes).withColumnRenamed("adresse_hash", "_key")
        e = e.join(a, "_key", "left")
        lat = F.when(hit, F.col("c_lat")).otherwise(F.col("lat"))
        lng = F.when(hit, F.col("c_lng")).otherwise(F.col("lng"))
        km = F.when(hit, F.col("c_km")).otherwise(F.col("distance_km"))
    else:
        lat, lng, km = F.col("c_lat"), F.col("c_lng"), F.col("c_km")
    return e.select(*employees.columns, lat.alias("coords_lat"), lng.alias("coords_lng"),
                    km.alias("distance_bureau_km"))

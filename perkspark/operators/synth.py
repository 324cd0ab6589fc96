"""Demo activities expanded from the athlete roster.

Every draw is a hash of (seed, roster row, month, slot, purpose), so the table
depends on the seed and the roster only, never on partitioning or task order.
Per roster row and month: 0 to 5 activities on distinct days, at one of the usual
hours, with distance and duration drawn uniformly in the sport's range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkspark.functions.clean import strip

# Sport (lower case, trimmed) -> (min metres, max metres, min seconds, max seconds); None: no distance.
SPORT_RANGES = {
    "running": (3000, 18000, 1080, 5400),
    "runing": (3000, 18000, 1080, 5400),
    "randonnée": (5000, 20000, 3600, 14400),
    "natation": (500, 3000, 1200, 3600),
    "vélo": (10000, 50000, 2400, 10800),
    "triathlon": (10000, 40000, 3600, 10800),
    "tennis": (None, None, 3600, 7200),
    "équitation": (None, None, 3600, 7200),
    "football": (None, None, 3600, 5400),
    "rugby": (None, None, 3600, 5400),
    "basketball": (None, None, 3600, 5400),
    "judo": (None, None, 3600, 5400),
    "badminton": (None, None, 2700, 5400),
    "boxe": (None, None, 2700, 4500),
    "tennis de table": (None, None, 1800, 3600),
    "escalade": (None, None, 5400, 10800),
    "voile": (None, None, 7200, 18000),
}
# Any other sport: no distance, 3600 to 5400 seconds.
OTHER_SPORT_SECONDS = (3600, 5400)

# Start hours of generated activities.
START_HOURS = [6, 7, 8, 12, 17, 18, 19, 20]
MAX_PER_MONTH = 5
# Blocks in which roster rows are numbered.
NUMBER_BLOCKS = 4096
COMMENT_SHARE = 0.2
# Comments of generated activities (this library's own wording).
COMMENTS = [
    "Bonne séance",
    "Sortie avec des collègues",
    "Séance courte avant le travail",
    "Reprise en douceur",
    "Objectif tenu",
]


def _u(seed: int, tag: str, *cols) -> Column:
    """A uniform draw in [0, 1) from a hash of the seed, a purpose tag and the keys."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def _between(u: Column, lo: Column, hi: Column) -> Column:
    return (lo + F.floor(u * (hi - lo + 1))).cast("bigint")


def _numbered(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``_number``, from 0 without gaps, the same under any partitioning.

    Rows are dealt into blocks by a hash of their keys and numbered within each; a block starts where
    those before it end. Only the table of block sizes passes through one task.
    """
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(NUMBER_BLOCKS)))
    sizes = blocked.groupBy("_block").agg(F.count("*").alias("_size"))
    starts = sizes.select("_block", (F.sum("_size").over(Window.orderBy("_block")) - F.col("_size")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy(*keys)) - 1
    return (blocked.withColumn("_within", within).join(F.broadcast(starts), "_block")
            .withColumn("_number", F.col("_start") + F.col("_within")).drop("_block", "_within", "_start"))


def generate_activities(roster: DataFrame, year: int = 2025, seed: int = 0, id_base: int = 0) -> DataFrame:
    """Activities of one year for every roster row (``sport_row_id``, ``rh_row_id`` keys).

    Roster rows are numbered without gaps, whatever their own ids, so that activity ids are unique:
    ``id_base + (roster number * 12 + month - 1) * 5 + slot``.
    """
    spark = roster.sparkSession
    roster = _numbered(roster, ["sport_row_id", "rh_row_id", "id_salarie", "sport_type"])
    ranges = spark.createDataFrame(
        [(k, v[0], v[1], v[2], v[3]) for k, v in SPORT_RANGES.items()],
        "_sport string, d_lo int, d_hi int, s_lo int, s_hi int")
    r = (roster.withColumn("_sport", F.lower(strip("sport_type")))
         .join(F.broadcast(ranges), "_sport", "left")
         .withColumn("_rh", F.coalesce(F.col("rh_row_id"), F.lit(0))))
    keys = [F.col("sport_row_id"), F.col("_rh")]
    months = r.withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(12))))
    first = F.make_date(F.lit(year), F.col("m"), F.lit(1))
    ndays = F.day(F.last_day(first))
    n = F.floor(_u(seed, "n", *keys, F.col("m")) * (MAX_PER_MONTH + 1)).cast("int")
    days = F.transform(
        F.slice(F.array_sort(F.transform(F.sequence(F.lit(1), ndays),
                                         lambda d: F.struct(F.xxhash64(F.lit(seed), F.lit("d"), *keys, F.col("m"), d)
                                                            .alias("h"), d.alias("d")))),
                1, n),
        lambda s: s["d"])
    slots = months.where(n > 0).select("*", F.posexplode(days).alias("k", "day"))
    k = [*keys, F.col("m"), F.col("k")]
    hour = F.element_at(F.array(*[F.lit(h) for h in START_HOURS]),
                        (F.floor(_u(seed, "h", *k) * len(START_HOURS)) + 1).cast("int"))
    minute = F.floor(_u(seed, "mi", *k) * 60).cast("int")
    start = F.make_timestamp_ntz(F.lit(year), F.col("m"), F.col("day"), hour, minute, F.lit(0))
    s_lo = F.coalesce(F.col("s_lo"), F.lit(OTHER_SPORT_SECONDS[0]))
    s_hi = F.coalesce(F.col("s_hi"), F.lit(OTHER_SPORT_SECONDS[1]))
    secs = _between(_u(seed, "s", *k), s_lo, s_hi).cast("int")
    dist = F.when(F.col("d_lo").isNotNull(),
                  _between(_u(seed, "dist", *k), F.col("d_lo"), F.col("d_hi")).cast("double"))
    comment = F.when(_u(seed, "c", *k) < COMMENT_SHARE,
                     F.element_at(F.array(*[F.lit(c) for c in COMMENTS]),
                                  (F.floor(_u(seed, "ct", *k) * len(COMMENTS)) + 1).cast("int")))
    act_id = (F.lit(id_base) + (F.col("_number") * 12 + F.col("m") - 1) * MAX_PER_MONTH + F.col("k")).cast("bigint")
    out = slots.select(
        act_id.alias("id"), F.col("id_salarie").alias("employee_id"), start.alias("date_debut"),
        (start + F.make_dt_interval(secs=secs)).alias("date_fin"), F.col("sport_type"),
        dist.alias("distance_m"), secs.alias("duree_s"), comment.alias("commentaire"),
        F.lit("generator").alias("source"),
        F.make_timestamp_ntz(F.year(F.add_months(first, 1)), F.month(F.add_months(first, 1)), F.lit(1),
                             F.lit(2), F.lit(0), F.lit(0)).alias("created_at"))
    return out


def replace_generated(existing: DataFrame, generated: DataFrame, purge: bool) -> DataFrame:
    """The activity table after a generator run: earlier generator rows dropped if ``purge``."""
    keep = existing.where(~F.coalesce(F.col("source") == "generator", F.lit(False))) if purge else existing
    return keep.unionByName(generated.select(existing.columns))

"""Display labels: distances, durations, commute modes, activity bands, calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkspark.functions.memo import column_memo


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Commute code -> label shown in the BI datasets.
MODE_LABELS = {
    "marche_running": "Marche / Running",
    "velo_trottinette": "Vélo / Trottinette",
    "transports_commun": "Transports en commun",
    "vehicule": "Véhicule",
}

# Five-way activity bands of the gold table: (lowest count, label), highest first.
FIVE_BANDS = [
    (30, "30+ activités"),
    (15, "15-29 activités (éligibles BE)"),
    (5, "5-14 activités"),
    (1, "1-4 activités"),
    (0, "0 activité"),
]

# Four-way bands of the wellbeing dataset: (lowest count, label), highest first.
WELLBEING_BANDS = [
    (25, "Très actif (25+)"),
    (15, "Actif (15-24) — éligible BE"),
    (5, "Occasionnel (5-14)"),
    (0, "Peu actif (0-4)"),
]

EM_DASH = "—"


@column_memo
def mode_label(c) -> Column:
    m = F.create_map(*[F.lit(x) for kv in MODE_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(m, _c(c)), _c(c))


def band(c, bands) -> Column:
    """Label of the first band whose lower edge the count reaches (counts below 0 take the last)."""
    expr = None
    for low, label in bands[:-1]:
        expr = (F.when(_c(c) >= low, F.lit(label)) if expr is None
                else expr.when(_c(c) >= low, F.lit(label)))
    return expr.otherwise(F.lit(bands[-1][1]))


@column_memo
def km_one_place(distance_m) -> Column:
    """Metres as kilometres rounded half-up to one decimal, as text with a point."""
    km = F.round(_c(distance_m).cast("decimal(24,4)") / F.lit(1000), 1)
    return km.cast("decimal(24,1)").cast("string")


@column_memo
def distance_label(distance_m) -> Column:
    """``'10,8 km'``; empty when the distance is missing or not positive."""
    d = _c(distance_m)
    return F.when(d.isNull() | (d <= 0), F.lit("")).otherwise(
        F.concat(F.regexp_replace(km_one_place(d), r"\.", ","), F.lit(" km")))


@column_memo
def duration_label(duree_s) -> Column:
    """``'46 min'``, ``'1h'``, ``'1h 05min'``; ``'?'`` when missing or not positive."""
    s = _c(duree_s)
    m = F.floor(s / 60).cast("bigint")
    h, r = F.floor(m / 60).cast("bigint"), F.pmod(m, F.lit(60))
    return (F.when(s.isNull() | (s <= 0), F.lit("?"))
            .when(m < 60, F.concat(m.cast("string"), F.lit(" min")))
            .when(r == 0, F.concat(h.cast("string"), F.lit("h")))
            .otherwise(F.concat(h.cast("string"), F.lit("h "), F.lpad(r.cast("string"), 2, "0"),
                                F.lit("min"))))


@column_memo
def feed_distance(distance_m) -> Column:
    """``'10.8 km'`` as the activity feed prints it; a dash when missing or zero."""
    d = _c(distance_m)
    return F.when(d.isNull() | (d == 0), F.lit(EM_DASH)).otherwise(
        F.concat(km_one_place(d), F.lit(" km")))


@column_memo
def feed_duration(duree_s) -> Column:
    """``'46min'``, ``'1h05'``, ``'1h00'``; a dash when missing or zero."""
    s = _c(duree_s)
    m = F.floor(s / 60).cast("bigint")
    h, r = F.floor(m / 60).cast("bigint"), F.pmod(m, F.lit(60))
    return (F.when(s.isNull() | (s == 0), F.lit(EM_DASH))
            .when(m < 60, F.concat(m.cast("string"), F.lit("min")))
            .otherwise(F.concat(h.cast("string"), F.lit("h"), F.lpad(r.cast("string"), 2, "0"))))


@column_memo
def month_start(ts) -> Column:
    return F.trunc(_c(ts).cast("date"), "month")


@column_memo
def month_label(d) -> Column:
    """English three-letter month and year: ``'Mar 2025'``."""
    return F.date_format(_c(d), "MMM yyyy")


@column_memo
def quarter_label(d) -> Column:
    """``'T1 2025'``."""
    return F.concat(F.lit("T"), F.quarter(_c(d)).cast("string"), F.lit(" "), F.year(_c(d)).cast("string"))

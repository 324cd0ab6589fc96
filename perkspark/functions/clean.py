"""Normalisers for the text cells of the HR sheets and sport declarations.

Every cell of the sheets arrives as text. These functions turn one column into a
typed, cleaned column with native Spark expressions only, so they stay inside
whole-stage codegen and apply to whole tables without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkspark.functions.memo import column_memo

# Leading and trailing white space, Unicode-aware (Spark's trim only strips spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# Sign, digits, optional fraction; no exponent, no comma, no inner space.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Texts that stand for an empty cell, compared in lower case after trimming.
NULL_TOKENS = ["", "nan", "none", "nat"]

# Date layouts tried in this order after the spreadsheet day serial.
DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "d/M/yyyy", "M/d/yyyy"]
# Day 0 of spreadsheet day serials.
SERIAL_EPOCH = "1899-12-30"

# Commute spellings (lower case) and their codes.
COMMUTE_MODES = {
    "marche/running": "marche_running",
    "vélo/trottinette/autres": "velo_trottinette",
    "transports en commun": "transports_commun",
    "véhicule thermique/électrique": "vehicule",
    "velo/trottinette/autres": "velo_trottinette",
    "vehicule thermique/electrique": "vehicule",
    "marche/runing": "marche_running",
}
COMMUTE_CODES = ["marche_running", "velo_trottinette", "transports_commun", "vehicule"]

# Sport spellings (lower case) and their corrected names.
SPORT_SPELLINGS = {
    "runing": "Running",
    "running": "Running",
    "randonnée": "Randonnée",
    "natation": "Natation",
    "tennis": "Tennis",
    "football": "Football",
    "badminton": "Badminton",
    "basketball": "Basketball",
    "rugby": "Rugby",
    "judo": "Judo",
    "boxe": "Boxe",
    "escalade": "Escalade",
    "triathlon": "Triathlon",
    "voile": "Voile",
    "équitation": "Équitation",
    "tennis de table": "Tennis de table",
    "vélo": "Vélo",
}


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


@column_memo
def strip(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(c), _EDGE_SPACE, "")


@column_memo
def is_null_token(c) -> Column:
    """True for NULL or a cell that means empty: blank, nan, none, nat in any case."""
    t = strip(c)
    return _c(c).isNull() | F.lower(t).isin(NULL_TOKENS)


@column_memo
def null_if_token(c) -> Column:
    """The value unchanged, or NULL when it is a null token."""
    return F.when(~is_null_token(c), _c(c))


@column_memo
def stripped_or_null(c) -> Column:
    """The trimmed value, or NULL when it is a null token."""
    t = strip(c)
    return F.when(~F.lower(t).isin(NULL_TOKENS), t)


# The ``*_text`` forms take a column already trimmed with null tokens removed
# (``stripped_or_null``). Jobs compute that column once in one projection and
# normalise from it in the next, so each cell is trimmed once per row.

@column_memo
def id_from_text(t) -> Column:
    t = _c(t)
    as_int = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,10)").try_cast("bigint").cast("string"))
    return F.coalesce(as_int, t)


@column_memo
def date_from_text(t) -> Column:
    t = _c(t)
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    serial = F.when((num > 1000) & (num < 100000),
                    F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(num).cast("int")))
    parsed = [F.try_to_timestamp(t, F.lit(fmt)).cast("date") for fmt in DATE_FORMATS]
    return F.when(num.isNotNull(), serial).otherwise(F.coalesce(*parsed))


@column_memo
def amount_from_text(t) -> Column:
    t = _c(t)
    exact = F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("decimal(38,18)"))
    return F.round(exact, 2).try_cast("decimal(12,2)")


@column_memo
def day_count_from_text(t) -> Column:
    return F.substring_index(_c(t), ".", 1).try_cast("int")


@column_memo
def commute_mode_from_text(t) -> Column:
    return F.try_element_at(_map(COMMUTE_MODES), F.lower(_c(t)))


@column_memo
def capitalize(c) -> Column:
    """First character upper case, the rest lower case (not word by word)."""
    t = _c(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


@column_memo
def sport_from_text(t) -> Column:
    t = _c(t)
    return F.coalesce(F.try_element_at(_map(SPORT_SPELLINGS), F.lower(t)), capitalize(t))


@column_memo
def normalize_id(c) -> Column:
    """Employee number: numeric text becomes its integer part as text, other text is trimmed.

    ``'010000749'``, ``'10000749.0'`` and ``'1.0000749E+07'`` all give ``'10000749'``.
    """
    return id_from_text(stripped_or_null(c))


@column_memo
def normalize_date(c) -> Column:
    """A date from a day serial (1000 < n < 100000) or the first matching layout, else NULL."""
    return date_from_text(stripped_or_null(c))


@column_memo
def normalize_amount(c) -> Column:
    """A plain decimal number rounded half-up to 2 places as decimal(12,2), else NULL."""
    return amount_from_text(stripped_or_null(c))


@column_memo
def normalize_day_count(c) -> Column:
    """The text before the first '.' as an integer, else NULL (``'25.5'`` gives 25)."""
    return day_count_from_text(stripped_or_null(c))


@column_memo
def normalize_commute_mode(c) -> Column:
    """One of the four commute codes, or NULL for an unknown spelling."""
    return commute_mode_from_text(stripped_or_null(c))


@column_memo
def normalize_sport(c) -> Column:
    """Corrected sport name: known spellings from the map, other text capitalised."""
    return sport_from_text(stripped_or_null(c))

"""Route keys of the commute-distance cache."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkspark.functions.clean import strip
from perkspark.functions.memo import column_memo

# Commute code -> travel mode asked of the route provider.
ROUTE_MODES = {
    "marche_running": "walking",
    "velo_trottinette": "bicycling",
    "transports_commun": "transit",
    "vehicule": "driving",
}
# Only these travel modes are ever looked up or cached.
LOOKUP_MODES = ["walking", "bicycling"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@column_memo
def route_mode(commute_code) -> Column:
    m = F.create_map(*[F.lit(x) for kv in ROUTE_MODES.items() for x in kv])
    return F.try_element_at(m, _c(commute_code))


@column_memo
def route_key(origin, destination, mode) -> Column:
    """SHA-256 hex of ``lower(trim(origin)) | lower(trim(destination)) | mode``."""
    return F.sha2(F.concat_ws("|", F.lower(strip(origin)), F.lower(strip(destination)), _c(mode)), 256)

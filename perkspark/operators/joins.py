"""Joins of the activity facts with a per-employee table, safe when one key is hot.

One employee number can hold a large share of all activities. A plain shuffle
join sends all of that key's rows to one task. Here each fact row gets a salt
from its own id and the per-employee side is copied once per salt value (a fixed,
small fan-out), so a hot key is spread over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def salted_left_join(facts: DataFrame, fact_key: str, salt_from: str, dim: DataFrame, dim_key: str,
                     salts: int = DEFAULT_SALTS) -> DataFrame:
    """``facts LEFT JOIN dim ON facts[fact_key] = dim[dim_key]``, salted on ``salt_from``.

    ``dim`` must hold at most one row per key (it is copied ``salts`` times).
    """
    f = facts.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)).cast("int"))
    d = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    j = f.join(d, (f[fact_key] == d[dim_key]) & (f["_salt"] == d["_salt"]), "left")
    return j.drop(f["_salt"]).drop(d["_salt"])

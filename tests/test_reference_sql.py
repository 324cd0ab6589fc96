"""Every dataset with a reference statement equals it, on the sf0.01 and odd tables."""

import pytest

from perkspark.plans import queries as q
from perkspark.plans.reference_sql import REFERENCE_SQL
from perkspark.testing import compare

from conftest import sf

LIBRARY = {
    "build_silver_employees": q.build_silver_employees,
    "compute_benefits_gold": q.compute_benefits_gold,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, folder):
    fn = LIBRARY.get(name) or getattr(q, name)
    d = sf(folder)
    problems = compare(fn(spark, d), d, REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)

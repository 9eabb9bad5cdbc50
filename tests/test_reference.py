"""Each library query against its reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from cohortkit import jobs
from cohortkit.plans import reference_sql
from compare import diff, duck, rows_of_duck, rows_of_spark

# Query names whose job function carries a different Python name.
ALIASES = {"participation": "participation_pooled"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    job = getattr(jobs, ALIASES.get(name, name))
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(duck(root), reference_sql.QUERIES[name])
    assert got == want, diff(got, want)

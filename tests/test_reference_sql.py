"""Every query with reference SQL returns exactly what that SQL returns in DuckDB over the same
Parquet tables: on the smallest data set and on the small tables full of nulls, repeated rows
and repeated keys."""

from __future__ import annotations

import pytest

from coverroute.plans import insights, jobs, modeling, quality, reports, revisions
from coverroute.plans.sql import oracle_queries
from coverroute.sources import loaders

from tests.oracle import compare

MODULES = (jobs, reports, insights, quality, modeling, revisions, loaders)
NAMES = sorted(oracle_queries())


def job_for(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def test_every_reference_query_has_a_job():
    for name in NAMES:
        assert callable(job_for(name))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    result = job_for(name)(spark, folder)
    ok, message = compare(result, folder, oracle_queries()[name])
    assert ok, f"{name} on {which}: {message}"

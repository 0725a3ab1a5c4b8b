"""Every job with reference SQL returns the same rows as that SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from roadflow.plans import batch, jobs
from roadflow.plans.reference import reference_sql
from tests.conftest import data_dir, duck_for
from tests.oracle import assert_same, duck_rows, spark_rows

SQL = reference_sql()

# Jobs of (spark, data_dir) in the library, by name.
JOBS = {
    name: getattr(mod, name)
    for mod in (batch, jobs)
    for name in dir(mod)
    if name in SQL and callable(getattr(mod, name))
}

# Results built from long floating-point chains (deviations, correlations) get a looser tolerance.
LOOSE = {"congestion_anomalies": 1e-6, "speed_congestion_correlation": 1e-6}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    con = duck_for(path)
    expected = duck_rows(con, SQL[name])
    got = spark_rows(JOBS[name](spark, path))
    assert_same(got, expected, rel=LOOSE.get(name, 1e-9))

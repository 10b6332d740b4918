"""Jobs whose result SQL can state, compared with that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from roofline.plans import jobs
from roofline.plans.sql import ORACLES

from .compare import rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_job_equals_reference_sql(spark, name, folder, request):
    path = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, path)
    cols, want = rows_of_duckdb(path, ORACLES[name])
    assert got.columns == cols
    assert rows_of_spark(got) == want

"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, data_dir

from fleetrecon.jobs import JOBS, REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    assert_same_rows(JOBS[name](spark, base), REFERENCE_SQL[name], base)

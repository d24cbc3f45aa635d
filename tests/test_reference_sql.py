"""Jobs against reference SQL run by DuckDB on the same landing tables."""

import pytest

from adpulse import jobs
from adpulse.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    expected = duckdb_frame(folder, REFERENCE_SQL[name])
    assert_same_rows(getattr(jobs, name)(spark, folder), expected)

"""Each analysis that ships a SQL statement must return the same rows as that statement."""

import pytest
from conftest import assert_same_rows, data_folder, duckdb_rows

import reviewlens.jobs as jobs
import reviewlens.streaming.jobs as stream_jobs
from reviewlens.plans import reference_sql, reference_sql_names


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf, name):
    folder = data_folder(sf)
    df = (getattr(jobs, name, None) or getattr(stream_jobs, name))(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(reference_sql(name), folder)
    assert expected, f"{name}: reference result is empty, so the comparison proves nothing"
    assert_same_rows(rows, expected)

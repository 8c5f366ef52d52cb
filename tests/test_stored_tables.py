"""Tables left by the writing jobs (incremental loads, merges, partition
replacement) equal DuckDB statements of their final state, audit columns aside."""

import pytest

from paddock import sql
from paddock.plans import jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_rows

AUDIT = {"ingestion_date", "created_date", "updated_date"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.stored_names())
def test_stored_table_matches(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    actual = df.select([c for c in df.columns if c not in AUDIT]).toPandas()
    expected = duckdb_rows(sql.stored_statement(name), folder)
    assert_same_rows(actual, expected)

"""Each job against reference SQL over the same tables (sf0.01, DuckDB)."""

import duckdb
import pytest

from arbora.plans import parcels, subscribers
from tests.conftest import duck_views, normalized

SPARK_TYPE = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    duck_views(con, folder)
    return con


def test_forest_settings_check_matches_reference_sql(spark, sf001):
    from arbora.plans import runs

    con = duckdb.connect()
    duck_views(con, sf001)
    got = normalized(runs.check_forest_settings(spark, sf001).collect())
    assert got == normalized(con.sql(runs.CHECK_FOREST_SETTINGS_SQL).fetchall())

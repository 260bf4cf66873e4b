"""Every query with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from larkspur.plans import flights
from tests.conftest import ODD, assert_same_as_sql, duckdb_over


@pytest.fixture(scope="module")
def odd_duck():
    return duckdb_over(ODD)


def test_capped_files_hold_at_most_max_rows(spark, duck, tables):
    df = flights.flight_capped_files(spark, tables, max_rows=50)
    assert_same_as_sql(df, duck, flights.YEAR_LAYOUT_SQL)
    from pyspark.sql import functions as F
    per_file = df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 50

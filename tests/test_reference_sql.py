"""Each catalogue query equals its DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from voltaic.operators.reference_sql import available, reference_sql
from voltaic.plans import catalog

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    con = duck(sf001)
    expected = rows_of_duck(con, reference_sql(name))
    got = rows_of_spark(df)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    con = duck(odd_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, reference_sql(name)))

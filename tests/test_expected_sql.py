"""Each query with expected-result SQL returns the same rows as that SQL on DuckDB."""

import pytest

from starmart.plans import queries
from starmart.plans.sql_expected import expected_names, expected_sql
from tests.frames import assert_same


@pytest.mark.parametrize("name", expected_names())
def test_query_matches_expected_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    assert_same(df, expected_sql(name), sf001)


# The odd tables' landed lines are those of the regular tables, so the law
# "staged file equals hotel_bookings" is not expected to hold there.
ODD_SKIP = {"staged_hotel_bookings"}


@pytest.mark.parametrize("name", [n for n in expected_names() if n not in ODD_SKIP])
def test_query_matches_expected_sql_on_odd_rows(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    assert_same(df, expected_sql(name), odd)

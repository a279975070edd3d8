"""Check that each query with a SQL definition returns the same schema and rows as DuckDB."""

import pytest

from fareweather.plans.catalog import get_all_queries
from fareweather.plans.definitions import get_sql_definition
from tests.compare import assert_matches_sql, collect_rows

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
# These queries list columns or metrics even for empty input, but only with zero or null values.
HAS_DATA_FILTERS = {
    "describe_warehouse": "row_count > 0",
    "serve_dashboard_panel": "number_value != 0 OR text_value IS NOT NULL",
}


@pytest.mark.parametrize("data_dir", ["small", "odd", "empty"], indirect=True)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, name, data_dir):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), get_sql_definition(query), data_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_definition_returns_no_data_for_empty_tables(
    spark, empty_dir, name
):
    expected = [(None, None, None)] if name == "weather_lift_interval" else []
    assert (
        collect_rows(
            QUERIES[name](spark, empty_dir).filter(HAS_DATA_FILTERS.get(name, "true"))
        )
        == expected
    )

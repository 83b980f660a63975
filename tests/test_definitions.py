"""Test that every deterministic query matches its reference SQL definition."""

from pathlib import Path

import pytest

import tallygrid
from tallygrid.definitions import load_sql_definition
from tallygrid.queries import QUERY_PACKAGES, all_queries
from tests.compare import assert_matches_sql, connect

PACKAGE_DIR = Path(tallygrid.__file__).parent
SQL_FILES = [
    path
    for package in QUERY_PACKAGES
    for path in PACKAGE_DIR.glob(f"{package}/*.sql")
    if ".spark" not in path.suffixes
]
DEFINITIONS = {
    path.stem: f"{path.parent.name}/{path.stem}" for path in sorted(SQL_FILES)
} | dict.fromkeys(["stream_daily_revenue"], "plans/daily_revenue")
# These queries compute running totals across partitions, so they must be tested with multiple partitions.
SLICED_QUERIES = [
    "revenue_reconcile",
    "product_abc_ranking",
    "price_band_revenue",
    "ingestion_lag_profile",
]


def list_queries_in_packages(*packages: str) -> list[str]:
    return [
        name
        for name, query in all_queries().items()
        if query.__module__.split(".")[1] in packages
    ]


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_on_edge_case_data(spark, awkward_shop, name):
    sql = load_sql_definition(DEFINITIONS[name])
    assert (
        connect(awkward_shop).sql(sql).to_arrow_table().num_rows
    ), "an empty result would prove nothing"
    assert_matches_sql(all_queries()[name](spark, awkward_shop), sql, awkward_shop)


@pytest.mark.parametrize("name", [*list_queries_in_packages("plans"), *SLICED_QUERIES])
def test_query_matches_sql_on_generated_data(spark, small_shop, many_partitions, name):
    assert_matches_sql(
        all_queries()[name](spark, small_shop),
        load_sql_definition(DEFINITIONS[name]),
        small_shop,
    )

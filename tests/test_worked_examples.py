"""Tests for audit, history and dashboard queries on a small dataset with hand-calculated results."""

from datetime import date

import pytest

from tallygrid.queries import all_queries
from tests.rows import utc_timestamp, with_ingest_seq, jan, collect_tuples, write_shop

CATALOG = [
    (1, "rake", 10.0, None),
    (2, "hoe", 10.0, utc_timestamp("2024-12-01")),
    # SKU 1: the price is set to null, then to a higher value.
    (1, "rake", None, utc_timestamp("2025-01-05 09:00")),
    (1, "rake", 12.0, utc_timestamp("2025-01-12 09:00")),
    # SKU 2: discounted for two hours.
    (2, "hoe", 8.0, utc_timestamp("2025-01-20 10:00")),
    (2, "hoe", 10.0, utc_timestamp("2025-01-20 12:00")),
    # SKU 3: added to the catalog just after the January close.
    (3, "spade", 1.0, utc_timestamp("2025-02-01 00:00")),
]
INGESTIONS = [
    # Quantity 5 is ingested twice, then corrected to 7 after the January close.
    (1, "W-1", 5, jan(3), utc_timestamp("2025-01-03 10:00")),
    (1, "W-1", 5, jan(3), utc_timestamp("2025-01-03 11:00")),
    (1, "W-1", 7, jan(3), utc_timestamp("2025-02-02 10:00")),
    # The same sale is resent with the next day's date.
    (1, "W-2", 3, jan(10), utc_timestamp("2025-01-10 10:00")),
    (1, "W-2", 3, jan(11), utc_timestamp("2025-01-11 10:00")),
    # Conflicting quantities (2 and 6) share a timestamp; the first ingested row is kept.
    (2, "W-3", 2, jan(21), utc_timestamp("2025-01-21 10:00")),
    (2, "W-3", 6, jan(21), utc_timestamp("2025-01-21 10:00")),
    (3, "W-3", 5, jan(21), utc_timestamp("2025-01-21 10:00")),
    # An unknown SKU, and a sale outside the reporting period.
    (9, "W-4", 4, jan(21), utc_timestamp("2025-01-21 12:00")),
    (2, "W-5", 50, date(2025, 2, 1), utc_timestamp("2025-02-01 12:00")),
]
EXPECTED = {
    "price_change_response": [
        (1, utc_timestamp("2025-01-05 09:00"), jan(5), 10.0, None, 7, 6),
        (1, utc_timestamp("2025-01-12 09:00"), jan(12), None, 12.0, 6, 0),
        (2, utc_timestamp("2025-01-20 10:00"), jan(20), 10.0, 8.0, 0, 2),
        (2, utc_timestamp("2025-01-20 12:00"), jan(20), 8.0, 10.0, 0, 2),
    ],
    "revenue_restatement": [(1, jan(3), 5, 7, 2, 24.0)],
    "duplicate_overstatement": [
        (1, 5, 23, 3, 13, 10, 23 / 13),
        (2, 2, 8, 1, 2, 6, 4.0),
        (3, 1, 5, 1, 5, 0, 1.0),
        (9, 1, 4, 1, 4, 0, 1.0),
    ],
    "duplicate_products": [(1, 3, 2, 12.0, 13, 130.0), (2, 3, 2, 10.0, 2, 36.0)],
    "orphan_sales": [(9, 1, 1, 4, jan(21), jan(21))],
    "redated_sales": [(1, "W-2", 2, jan(10), jan(11), jan(11), 6, 3)],
    "timestamp_tie_conflicts": [
        (2, "W-3", jan(21), utc_timestamp("2025-01-21 10:00"), 2, 2, 2, 6)
    ],
    "ingestion_disposition": [
        (7, 21, "superseded"),
        (14, 21, "superseded"),
        (21, 21, "counted"),
        (28, 28, "counted"),
        (35, 35, "counted"),
        (42, 42, "counted"),
        (49, 42, "superseded"),
        (56, 56, "counted"),
        (63, 63, "unknown_sku"),
        (70, 70, "out_of_period"),
    ],
    "product_abc_ranking": [
        (1, 13, 156.0, 1, 156 / 181, "A"),
        (2, 2, 20.0, 2, 176 / 181, "B"),
        (3, 5, 5.0, 3, 1.0, "C"),
    ],
    "top_products_per_day": [
        (jan(3), 1, 1, "rake", 7, 84.0, 1.0),
        (jan(10), 1, 1, "rake", 3, 36.0, 1.0),
        (jan(11), 1, 1, "rake", 3, 36.0, 1.0),
        (jan(21), 1, 2, "hoe", 2, 20.0, 0.8),
        (jan(21), 2, 3, "spade", 5, 5.0, 0.2),
    ],
    "zero_sales_streaks": [
        (1, jan(1), jan(2), 2, False),
        (1, jan(4), jan(9), 6, False),
        (1, jan(12), jan(31), 20, False),
        (2, jan(1), jan(20), 20, False),
        (2, jan(22), jan(31), 10, False),
        (3, jan(1), jan(20), 20, False),
        (3, jan(22), jan(31), 10, False),
    ],
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    tables = {
        "products": with_ingest_seq(CATALOG),
        "sales_ingestions": with_ingest_seq(INGESTIONS),
    }
    shop_dir = write_shop(tmp_path_factory.mktemp("by-hand"), **tables)
    return lambda name: all_queries()[name](spark, shop_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(query, name):
    assert collect_tuples(query(name)) == EXPECTED[name]


def test_revenue_at_close_excludes_later_products_and_corrections(query):
    report_df = query("revenue_at_close")
    assert collect_tuples(report_df.groupBy("sku_id").count()) == [
        ("1", 3 * 31),
        ("2", 3 * 31),
    ]
    assert collect_tuples(
        report_df.where("sku_id = '1' AND price = 12 AND sales != 0").drop(
            "sku_id", "price"
        )
    ) == [
        (jan(3), 5, 60.0),
        (jan(10), 3, 36.0),
        (jan(11), 3, 36.0),
    ]


def test_unchanged_quantity_does_not_create_new_version(query):
    assert [
        row[3:]
        for row in collect_tuples(
            query("sale_version_history").where("order_id = 'W-1'")
        )
    ] == [
        (
            1,
            5,
            utc_timestamp("2025-01-03 10:00"),
            utc_timestamp("2025-02-02 10:00"),
            False,
        ),
        (2, 7, utc_timestamp("2025-02-02 10:00"), None, True),
    ]


def test_totals_audit_reports_surplus_from_duplicate_catalog_rows(query):
    assert collect_tuples(query("revenue_totals_audit").where("source_units != 0")) == [
        (jan(3), 7, 0, 21, 14),
        (jan(10), 3, 0, 9, 6),
        (jan(11), 3, 0, 9, 6),
        (jan(21), 11, 4, 11, 4),
    ]

"""A small shop dataset with edge-case values and frequent key collisions.

All rows, including the malformed records, are synthetic test data.
"""

import random
from datetime import date, timedelta
from math import inf, nan

from tests.rows import make_archive_rows, utc_timestamp, with_ingest_seq, jan

INT_ABOVE_DOUBLE_PRECISION = 9_007_199_254_740_993
SKUS = [None, -4, 0, 1, 2, 3, 10, 12, 15, 99, INT_ABOVE_DOUBLE_PRECISION]
ORDER_IDS = [
    None,
    "",
    " ",
    "W-1",
    "w-1",
    "W-1 ",
    "caf\u00e9",
    "cafe\u0301",
    'B "2",\n3',
    "x" * 1400,
]
DAYS = [
    None,
    date(1970, 1, 1),
    date(2024, 12, 26),
    date(2024, 12, 31),
    jan(1),
    jan(2),
    jan(31),
    date(2025, 2, 1),
]
QUANTITIES = [None, -3, -1, 0, 1, 1, 2, 3, 12, 3_000_000_000]
PRICES = [None, nan, inf, -inf, -5.0, 0.0, -0.0, 0.004, 2.5, 2.5, 9.99, 100.25]
TIMESTAMPS = [
    None,
    utc_timestamp("1969-12-31 23:59:59.5"),
    utc_timestamp("2024-12-31 23:59:59.999999"),
    utc_timestamp("2025-01-01 00:00:00"),
    utc_timestamp("2025-01-02 00:00:00"),
    utc_timestamp("2025-01-02 00:59:59.999999"),
    utc_timestamp("2025-01-03 00:00:00"),
    utc_timestamp("2025-01-03 01:00:00"),
    utc_timestamp("2025-01-31 23:59:59.999999"),
    utc_timestamp("2025-02-01 00:00:00"),
    utc_timestamp("2025-02-08 00:00:00"),
    utc_timestamp("2025-03-09 10:30:00"),
]

PRODUCT_FILES = {
    9: [
        "sku_id,sku_description,price,insert_timestamp_utc",
        '007,"nut, ""large""\nsecond line",+4.25,2025-01-02T00:00:00Z',
        "",
        " 2 , left\\right ,1e2,2025-03-09 11:30:00+01:00",
        "2,,.5,2025-03-09T10:30:00",
        '3,"",-NaN,unknown',
        "+10,#1 \U0001f33f,Infinity,2025-02-30T00:00:00Z",
        f"{INT_ABOVE_DOUBLE_PRECISION},short record,5.",
    ],
    10: [
        '"price",note,price,"insert_timestamp_utc",sku_description,sku_id,',
        "n/a,the last price counts,3.5,2025-03-09T10:30:00.000000-00:00,tie across files,2,,one field too many",
    ],
    11: [
        "sku_id,sku_description,price,insert_timestamp_utc",
        "1,fine,1,",
        '4,a,"12,99",',
        "5,b,1d,",
        "6,c,,",
    ],
    12: ["sku_id;sku_description;price;insert_timestamp_utc", "1;semicolons;2;"],
    13: ["SKU_ID,sku_description,price ,insert_timestamp_utc"],
    14: ["sku_id,sku_description,price,insert_timestamp_utc"],
}
SALES_FILES = {
    -1: [
        "sku_id,order_id,sales,orderdate_utc,insert_timestamp_utc",
        "2,W-1,3,2025-01-01,2025-01-01T10:00:00Z",
        "2,W-1,5,2025-01-01,2025-01-01 11:00:00",
        "002,W-1 ,+1,2025-01-01,2025-01-01T10:00:00+02:00",
        "2,W-1 ,4,2025-01-01,2025-01-01T09:00:00.5Z",
        "7,,9,2025-01-31,2025-02-01T00:00:00Z",
        '7,"",4,2025-01-31,2025-02-01T00:00:00Z',
        "7,a,4,2025-01-21 08:00:00,2025-01-21T08:00:00Z",
        "7,a,4, 2025-01-21,2025-01-21T24:00:00Z",
        '7,a,4,"2025-01-21\n",2025-01-21T08:00:00.1234567Z',
        "10,b,-1,2025-01-20,unknown",
        "10,b,6,2025-01-20,2025-03-09T10:30:00Z",
    ],
    100: [
        'insert_timestamp_utc,"a\nnote",orderdate_utc,sales,order_id,sku_id',
        '2025-02-01T00:00:00Z,"line\n\n2,W-1,99",2025-01-31,8,,7',
        "",
        *(
            f"2025-02-08T00:00:00Z,,2025-01-0{day},1,W-1,{sku}"
            for day in (1, 2)
            for sku in (1, 3, 10, 12)
        ),
    ],
    20: [
        "sku_id,order_id,sales,orderdate_utc,insert_timestamp_utc",
        "2,c,1,2025-01-05,",
        "2,d,3.0,2025-01-05,",
        "9223372036854775808,e,1_000,0000-01-01,",
        "-9223372036854775808,f,٣,2025-02-29,",
        " ",
    ],
    21: ["sku_id,order_id,quantity,orderdate_utc", "2,g,1,2025-01-05"],
    22: [
        "",
        "sku_id,order_id,sales,orderdate_utc,insert_timestamp_utc",
        "2,h,1,2025-01-05,",
    ],
    23: ["sku_id,order_id,sales,orderdate_utc,insert_timestamp_utc"],
}
PERIODS = [
    (1, "2025-01-01", "2025-01-31"),
    (2, "2025-01-01", "2025-01-31"),
    (3, "2024-02-27", "2024-03-01"),
    (4, "1970-01-01", "1970-01-01"),
    (-5, "2025-01-02", "2025-01-01"),
    (6, "2025-02-01", "2025-02-29"),
    (7, "2025-1-1", "2025-01-07"),
    (8, "2025-01-01\n", "2025-01-07"),
    (9, None, ""),
    (10, "0025-01-01", "0025-01-02"),
    (11, "1582-10-04", "1582-10-10"),
]


def _generate_products(rng: random.Random) -> list[tuple]:
    descriptions = [None, "", "  ", "oak rake", "OAK RAKE", "steel clamp, large"]
    column_values = (
        [sku for sku in SKUS if sku != 99],
        descriptions,
        PRICES,
        TIMESTAMPS,
    )
    edge_case_rows = [tuple(map(rng.choice, column_values)) for _ in range(30)]
    regular_rows = [
        (sku, f"item {sku}", 1.25 * (sku % 7), None) for sku in range(100, 125)
    ]
    return edge_case_rows + regular_rows


def _generate_ingestions(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(260):
        sku, order_id, day = rng.choice(SKUS), rng.choice(ORDER_IDS), rng.choice(DAYS)
        rows += [
            (sku, order_id, rng.choice(QUANTITIES), day, rng.choice(TIMESTAMPS))
            for _ in range(rng.randint(1, 5))
        ]
    # A retry storm spanning midnight, with gaps of exactly 30 minutes and one gap just over that.
    timestamp = utc_timestamp("2025-01-14 22:00:00")
    for attempt in range(14):
        timestamp += timedelta(minutes=30, microseconds=attempt == 7)
        rows.append((100, "W-storm", attempt // 3, jan(14), timestamp))
    # A SKU with constant sales except for one spike, and a day on which more than ten products have revenue.
    rows += [
        (
            101,
            f"W-{day}",
            11 if day == 20 else 10,
            jan(day),
            utc_timestamp(f"{jan(day)} 12:00"),
        )
        for day in range(1, 32)
    ]
    rows += [
        (sku, f"A-{sku // 2}", 2, jan(9), utc_timestamp("2025-01-09 09:00"))
        for sku in range(102, 120)
    ]
    rng.shuffle(rows)
    return rows


def _generate_legacy_reports(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    skus = [
        None,
        "",
        "1",
        "2",
        "012",
        "12",
        "12.0",
        " 12",
        "12\n",
        "-4",
        "101",
        "105",
        str(INT_ABOVE_DOUBLE_PRECISION),
    ]
    days = [None, *(date(2024, 11, day) for day in (17, 18, 19, 24, 25))]
    prices = [*PRICES, 3.75, 3.75 + 3e-9, 3.75 - 3e-9, 3.75 + 5e-9, 9e-10, -9e-10, 2e-9]
    build_times = [utc_timestamp("2024-11-26 04:00")] * 5 + [
        utc_timestamp("2024-11-27 04:00"),
        None,
    ]
    sql_rows, csv_rows = [], []
    for _ in range(170):
        price, sales = rng.choice(prices), rng.choice(QUANTITIES)
        revenue = (
            None
            if price is None or sales is None
            else price * sales + rng.choice([0, 0, 0, 0.5])
        )
        row = [
            rng.choice(skus),
            rng.choice(days),
            price,
            sales,
            revenue,
            rng.choice(build_times),
        ]
        num_copies = rng.choice([1, 1, 1, 2])
        sql_rows += [tuple(row)] * rng.choice([num_copies] * 12 + [0])
        field_index = rng.randrange(2, 9)
        if field_index < 5:
            row[field_index] = (row[field_index] or 0) + (
                1 if field_index == 3 else rng.choice([0.005, 0.02])
            )
        csv_rows += [tuple(row)] * rng.choice([num_copies] * 12 + [0])
    sql_rows += [
        (sku, date(2024, 11, 20), price, 0, 0.0, build_times[0])
        for sku in ("101", "105")
        for price in prices
    ]
    return sql_rows, csv_rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    sql_rows, csv_rows = _generate_legacy_reports(rng)
    return {
        "products": with_ingest_seq(_generate_products(rng)),
        "sales_ingestions": with_ingest_seq(_generate_ingestions(rng))[::-1],
        "product_csv": make_archive_rows(PRODUCT_FILES)[::-1],
        "sales_csv": make_archive_rows(SALES_FILES)[::-1],
        "old_revenue_sql": sql_rows,
        "old_revenue_csv": csv_rows,
        "report_periods": PERIODS,
    }

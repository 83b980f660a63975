"""Reconcile two builds of the revenue table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    date_add,
    dayofmonth,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from tallygrid.functions.numeric import is_within_tolerance, zero_if_null
from tallygrid.operators.running import with_preceding_aggregates, with_range_slices
from tallygrid.operators.skew import HOT_KEY_ROW_THRESHOLD, join_lookup
from tallygrid.schemas import DATE
from tallygrid.scratch import materialize
from tallygrid.sources.shop import Shop

PRODUCT_DAY_KEY = ("sku_id", "date_id")
METRIC_COLUMNS = ("sales", "price", "revenue")
_SIDES = ("left", "right")


def find_mismatches(
    left: DataFrame, right: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return one row per mismatched product-day, with ``left_rows``, ``right_rows`` and a ``finding``.

    The finding is the first match among ``only_left``, ``only_right``, ``row_count``, ``sales``,
    ``price`` and ``revenue``. If a product-day has multiple rows, the two sides are paired in
    ascending order. Price and revenue may differ by ``tolerance``, and build timestamps are ignored.
    """
    combined = left.select(
        *PRODUCT_DAY_KEY, *METRIC_COLUMNS, lit("left").alias("side")
    ).unionByName(
        right.select(*PRODUCT_DAY_KEY, *METRIC_COLUMNS, lit("right").alias("side"))
    )
    # Nearly all product-days have identical rows on both sides and need no pairing.
    mismatched_keys = materialize(
        _find_mismatched_keys(combined).distinct(), "unsettled"
    )
    pairs = _align_runs(
        _runs(
            join_lookup(
                combined,
                mismatched_keys,
                PRODUCT_DAY_KEY,
                "left_semi",
                nulls_match=True,
            )
        )
    )

    left_row = col("left")
    right_row = col("right")
    comparisons = pairs.groupBy(*PRODUCT_DAY_KEY).agg(
        *(
            zero_if_null(F.max(col(side)["run_end"])).alias(f"{side}_rows")
            for side in _SIDES
        ),
        bool_and(left_row["sales"].eqNullSafe(right_row["sales"])).alias("same_sales"),
        bool_and(
            is_within_tolerance(left_row["price"], right_row["price"], tolerance)
        ).alias("same_price"),
        bool_and(
            is_within_tolerance(left_row["revenue"], right_row["revenue"], tolerance)
        ).alias("same_revenue"),
    )
    finding = (
        when(col("right_rows") == 0, "only_left")
        .when(col("left_rows") == 0, "only_right")
        .when(col("left_rows") != col("right_rows"), "row_count")
        .when(~col("same_sales"), "sales")
        .when(~col("same_price"), "price")
        .when(~col("same_revenue"), "revenue")
    )
    return comparisons.select(
        *PRODUCT_DAY_KEY, "left_rows", "right_rows", finding.alias("finding")
    ).dropna(subset="finding")


def _find_mismatched_keys(df: DataFrame) -> DataFrame:
    """Return the product-day key of each distinct row whose count differs between the two sides.

    A dense report repeats a product's metrics on most days. Days in a month with equal metrics
    are shuffled as a single row holding an array of per-day count differences (left minus right).
    """
    if df.schema["date_id"].dataType != DATE:
        return _runs(df).where(col("left") != col("right")).select(*PRODUCT_DAY_KEY)
    signed = df.withColumns(
        {
            "month": trunc("date_id", "month"),
            # A null date maps to day offset 0 of a null month.
            "day": zero_if_null(dayofmonth("date_id") - 1),
            "sign": when(col("side") == "left", 1).otherwise(-1),
        }
    )
    count_diffs = array(
        *(F.sum(when(col("day") == day, col("sign")).otherwise(0)) for day in range(31))
    )
    return (
        signed.groupBy("sku_id", "month", *METRIC_COLUMNS)
        .agg(count_diffs.alias("surpluses"))
        .select("sku_id", "month", posexplode("surpluses").alias("day", "surplus"))
        .where(col("surplus") != 0)
        .select("sku_id", date_add("month", "day").alias("date_id"))
    )


def _runs(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row on the ``left`` and ``right`` sides."""
    return df.groupBy(*PRODUCT_DAY_KEY, *METRIC_COLUMNS).agg(
        *(count_if(col("side") == side).alias(side) for side in _SIDES)
    )


def _align_runs(runs: DataFrame) -> DataFrame:
    """Pair the run-length encoded rows of both sides by rank, without expanding the runs.

    A pair only changes at a rank where a run starts, so it is enough to evaluate those ranks
    and forward-fill the most recent run on each side.
    """
    ranked = with_preceding_aggregates(
        with_range_slices(runs, [*PRODUCT_DAY_KEY, *METRIC_COLUMNS]),
        PRODUCT_DAY_KEY,
        METRIC_COLUMNS,
        col("range_slice"),
        **{f"{side}_rank": (F.sum, col(side)) for side in _SIDES},
    )
    run_starts = (
        struct(
            lit(side).alias("side"),
            zero_if_null(f"{side}_rank").alias("rank"),
            col(side).alias("length"),
        )
        for side in _SIDES
    )
    run_struct = struct((col("rank") + col("length")).alias("run_end"), *METRIC_COLUMNS)
    boundaries = (
        ranked.select(*PRODUCT_DAY_KEY, *METRIC_COLUMNS, inline(array(*run_starts)))
        .where(col("length") > 0)
        .groupBy(*PRODUCT_DAY_KEY, "rank")
        .agg(
            *(
                F.max(when(col("side") == side, run_struct)).alias(side)
                for side in _SIDES
            )
        )
    )
    with_prior_runs = with_preceding_aggregates(
        boundaries,
        PRODUCT_DAY_KEY,
        ["rank"],
        floor(col("rank") / HOT_KEY_ROW_THRESHOLD),
        **{f"{side}_before": (F.max, col(side)) for side in _SIDES},
    )
    return with_prior_runs.select(
        *PRODUCT_DAY_KEY,
        *(coalesce(side, f"{side}_before").alias(side) for side in _SIDES),
    )


def revenue_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the shop's legacy SQL-based and CSV-based reports."""
    shop = Shop(spark, data_dir)
    return (
        find_mismatches(shop.table("old_revenue_sql"), shop.table("old_revenue_csv"))
        .withColumnsRenamed({"left_rows": "sql_rows", "right_rows": "csv_rows"})
        .replace(
            {"only_left": "only_sql", "only_right": "only_csv"}, subset=["finding"]
        )
    )

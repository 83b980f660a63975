"""Product revenue rankings and price bands, computed without a single-partition sort of the catalog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.running import with_preceding_aggregates, with_range_slices
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import (
    get_current_prices,
    get_current_products,
    compute_product_totals,
)
from tallygrid.plans.sales import daily_sales
from tallygrid.scratch import checkpoint
from tallygrid.sources.shop import Shop


def rank_daily_top_products(
    products: DataFrame, ingestions: DataFrame, period: Period, top_n: int = 10
) -> DataFrame:
    """Return each day's top products by positive revenue, with their share of the day's total positive revenue."""
    daily_revenue = checkpoint(
        daily_sales(ingestions, period)
        .join(get_current_prices(products), "sku_id")
        .select(
            "date_id",
            "sku_id",
            col("sales").alias("units"),
            (col("price") * col("sales")).alias("revenue"),
        )
        .where(col("revenue") > 0)
    )
    # Spark applies a rank limit before the shuffle, but only if the window computes nothing else.
    rank = row_number().over(
        Window.partitionBy("date_id").orderBy(desc("revenue"), "sku_id")
    )
    top_products = daily_revenue.withColumn("rank_no", rank).where(
        col("rank_no") <= top_n
    )
    day_totals = daily_revenue.groupBy("date_id").agg(
        F.sum("revenue").alias("day_revenue")
    )
    day_share = (col("revenue") / col("day_revenue")).alias("day_share")
    return (
        top_products.join(day_totals, "date_id")
        .join(get_current_products(products, "sku_description"), "sku_id")
        .select(
            "date_id",
            "rank_no",
            "sku_id",
            "sku_description",
            "units",
            "revenue",
            day_share,
        )
    )


def classify_products_abc(
    products: DataFrame,
    ingestions: DataFrame,
    period: Period,
    a_share: float = 0.8,
    b_share: float = 0.95,
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products.

    All other products get the class ``none`` and a null rank.
    """
    order_by = [desc("revenue"), asc("sku_id")]
    has_revenue = col("revenue") > 0
    totals = with_range_slices(
        compute_product_totals(products, ingestions, period), order_by
    )
    total_revenue = totals.where(has_revenue).agg(F.sum("revenue")).scalar()
    ranked = with_preceding_aggregates(
        totals,
        [],
        order_by,
        col("range_slice"),
        above=(F.sum, lit(1)),
        earned_above=(F.sum, col("revenue")),
    ).withColumn("overall", total_revenue)

    preceding_revenue = zero_if_null("earned_above")
    preceding_share = preceding_revenue / col("overall")
    abc_class = (
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
    )
    return ranked.select(
        "sku_id",
        "units",
        "revenue",
        when(has_revenue, zero_if_null("above") + 1).alias("rank_no"),
        when(has_revenue, (preceding_revenue + col("revenue")) / col("overall")).alias(
            "cumulative_share"
        ),
        when(has_revenue, abc_class).otherwise("none").alias("abc_class"),
    )


def aggregate_by_price_band(
    products: DataFrame, ingestions: DataFrame, period: Period, num_bands: int = 10
) -> DataFrame:
    """Aggregate sales into price bands with similar product counts. Equal prices share a band; band 0 is unpriced."""
    aggregates = {
        "product_count": count("*"),
        "sold_count": count_if(col("units") > 0),
        "units": F.sum("units"),
        "revenue": F.sum("revenue"),
    }
    per_price = compute_product_totals(products, ingestions, period).groupBy("price")
    per_price = with_range_slices(
        per_price.agg(*(expr.alias(name) for name, expr in aggregates.items())),
        ["price"],
    )

    is_priced = col("price").isNotNull()
    priced_count = when(is_priced, col("product_count"))
    ranked = with_preceding_aggregates(
        per_price, [], ["price"], col("range_slice"), cheaper=(F.sum, priced_count)
    )
    total_priced = per_price.agg(F.sum(priced_count)).scalar()
    band = when(
        is_priced,
        call_function("div", zero_if_null("cheaper") * num_bands, total_priced) + 1,
    ).otherwise(0)
    return (
        ranked.withColumn("band", band.cast("int"))
        .groupBy("band")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
        .select(
            "band",
            "product_count",
            "sold_count",
            "min_price",
            "max_price",
            "units",
            "revenue",
        )
    )


def top_products_per_day(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's top ten products by revenue for each day."""
    shop = Shop(spark, data_dir)
    return rank_daily_top_products(shop.products, shop.ingestions, period)


def product_abc_ranking(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the ABC classification of the shop's products."""
    shop = Shop(spark, data_dir)
    return classify_products_abc(shop.products, shop.ingestions, period)


def price_band_revenue(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return units and revenue for each price decile of the shop's catalog."""
    shop = Shop(spark, data_dir)
    return aggregate_by_price_band(shop.products, shop.ingestions, period)

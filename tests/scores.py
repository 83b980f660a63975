"""Evaluate estimates and models against exact results and simple baselines computed in DuckDB."""

from pyspark.sql import DataFrame

from tallygrid.definitions import with_shared_ctes
from tests.compare import connect


def evaluate(sql: str, result_df: DataFrame, data_dir: str) -> tuple:
    """Run a single-row metrics query over the shop tables, shared CTEs and ``result_df`` (as ``result``)."""
    connection = connect(data_dir)
    connection.register("result", result_df.toArrow())
    return connection.sql(with_shared_ctes(sql)).fetchall()[0]


# Returns the row count and the maximum error as a fraction of the tolerance.
# The tolerance is the greater of 5% and 2 orders; a true count of 0 must match exactly.
ORDER_COUNT_ERROR_SQL = """
WITH span AS (
    SELECT date_id, unnest([date_id, date_id - 6, DATE '2025-01-01']) AS first_day,
           unnest([day_orders, week_orders, month_orders]) AS estimate
    FROM result
),
counted AS (
    SELECT estimate, count(DISTINCT order_id) AS exact
    FROM span LEFT JOIN sale ON orderdate_utc BETWEEN first_day AND date_id AND order_id <> ''
    GROUP BY date_id, first_day, estimate
)
SELECT (SELECT count(*) FROM result), max(abs(estimate - exact) / if(exact = 0, 0.1, greatest(2, 0.05 * exact)))
FROM counted
"""

# Counts daily percentiles that are missing, have the wrong basket count or exceed a rank error of 0.5%.
PERCENTILE_MISSES_SQL = """
WITH basket AS (
    SELECT orderdate_utc AS date_id, sum(price * sales) AS worth
    FROM sale JOIN product USING (sku_id)
    WHERE sales > 0 AND price IS NOT NULL AND order_id <> '' AND orderdate_utc IN (FROM january)
    GROUP BY order_id, orderdate_utc
),
exact AS (
    SELECT date_id, list(worth ORDER BY worth) AS sorted, count(*) AS n, unnest([50, 90, 99]) AS percentile
    FROM basket GROUP BY date_id
),
bounded AS (
    SELECT *, sorted[greatest(1, floor(n * (percentile - 0.5) / 100))::INT] AS low,
           sorted[least(n, ceil(n * (percentile + 0.5) / 100))::INT] AS high
    FROM exact
)
SELECT count(*) FILTER (
    NOT coalesce(n = basket_count AND basket_value BETWEEN low - 1e-9 * abs(low) AND high + 1e-9 * abs(high), false)
)
FROM bounded FULL JOIN result USING (date_id, percentile)
"""

# Counts hot SKUs (at least 0.1% of rows) that are missing or miscounted, plus false positives.
HOT_SKU_MISSES_SQL = """
WITH hot AS (
    SELECT sku_id, count(*) AS n, sum(count(*)) OVER () AS everything
    FROM sales_ingestions WHERE sku_id IS NOT NULL GROUP BY sku_id QUALIFY 1000 * n >= everything
)
SELECT count(*) FILTER (n IS DISTINCT FROM est_rows OR everything IS DISTINCT FROM total_rows)
FROM hot FULL JOIN result USING (sku_id)
"""

# Returns the row count and the number of days with both revenue and order count within about three standard errors.
SAMPLE_DAYS_IN_BOUNDS_SQL = """
WITH order_day AS (
    SELECT orderdate_utc AS date_id, coalesce(sum(price * sales), 0) AS worth
    FROM sale LEFT JOIN product USING (sku_id) GROUP BY order_id, orderdate_utc
),
exact AS (
    SELECT date_id, count(worth) AS n, coalesce(sum(worth), 0) AS revenue, coalesce(sum(worth * worth), 0) AS squares
    FROM january LEFT JOIN order_day USING (date_id) GROUP BY date_id
)
SELECT count(*),
       count(*) FILTER (abs(est_revenue - revenue) <= 9 * sqrt(squares) AND abs(sampled_orders - n / 10) <= sqrt(n) + 1)
FROM exact JOIN result USING (date_id)
"""

# Returns the invalid or missing row count and the absolute error relative to two baselines:
# a weekly seasonal naive forecast and an all-zero forecast.
FORECAST_ERROR_SQL = """
SELECT count(*) FILTER ((actual_units = coalesce(now.units, 0) AND forecast_units BETWEEN 0 AND 1e300) IS NOT TRUE)
           + abs(count(*) - 7 * (SELECT count(*) FROM product)),
       sum(abs(actual_units - forecast_units)) / sum(abs(actual_units - coalesce(before.units, 0))),
       sum(abs(actual_units - forecast_units)) / sum(abs(actual_units))
FROM result
LEFT JOIN sku_day now ON now.sku_id = result.sku_id AND now.date_id = result.date_id
LEFT JOIN sku_day before ON before.sku_id = result.sku_id AND before.date_id = result.date_id - 7
"""

# Returns the invalid or missing row count and the ratio of within-cluster to total sum of squares.
CLUSTER_SPREAD_SQL = """
WITH share AS (
    SELECT sku_id, weekday, sum(sales) AS sold,
           coalesce(sum(sales) FILTER (isodow(orderdate_utc) = weekday), 0) / sold AS part
    FROM (SELECT *, unnest(range(1, 8)) AS weekday FROM sale)
    WHERE sales > 0 AND sku_id IS NOT NULL AND orderdate_utc BETWEEN DATE '2024-12-25' AND DATE '2025-02-04'
    GROUP BY sku_id, weekday HAVING sold >= 20
),
deviation AS (
    SELECT *, part - avg(part) OVER (PARTITION BY weekday, cluster_id) AS within,
           part - avg(part) OVER (PARTITION BY weekday) AS overall
    FROM share FULL JOIN result USING (sku_id)
),
per_sku AS (
    SELECT sum(within * within) AS near, sum(overall * overall) AS far,
           bool_and(sold = units AND cluster_id BETWEEN 0 AND 3) AND abs(sqrt(near) - max(distance)) < 1e-6 AS correct
    FROM deviation GROUP BY sku_id
)
SELECT count(*) FILTER (correct IS NOT TRUE), sum(near) / sum(far) FROM per_sku
"""

# Returns the number of SKUs without five distinct recommendations,
# and the hit count on held-out baskets relative to a best-seller baseline.
RECOMMENDATION_HITS_SQL = """
WITH bought AS (
    SELECT DISTINCT order_id, sku_id, orderdate_utc >= DATE '2025-02-01' AS later
    FROM sale WHERE sales > 0 AND sku_id IS NOT NULL AND order_id <> ''
),
known AS (
    SELECT sku_id, count(*) AS baskets FROM bought WHERE NOT later GROUP BY sku_id
),
best AS (
    SELECT sku_id, (SELECT list(sku_id ORDER BY baskets DESC, sku_id)[:6] FROM known) AS sellers FROM known
),
baseline AS (
    SELECT sku_id, unnest([other FOR other IN sellers IF other <> sku_id][:5]) AS related_sku FROM best
),
together AS (
    SELECT a.sku_id, b.sku_id AS related_sku FROM bought a JOIN bought b USING (order_id) WHERE a.later AND b.later
),
suggested AS (
    SELECT sku_id, list(rank_no ORDER BY score DESC, rank_no) = [1, 2, 3, 4, 5]
           AND count(DISTINCT related_sku) FILTER (related_sku <> sku_id) = 5 AS correct
    FROM result GROUP BY sku_id
)
SELECT (SELECT count(*) FROM known FULL JOIN suggested USING (sku_id) WHERE correct IS NOT TRUE OR baskets IS NULL),
       (SELECT count(*) FROM result JOIN together USING (sku_id, related_sku))
       / (SELECT count(*) FROM baseline JOIN together USING (sku_id, related_sku))
"""

# Returns the invalid or missing row count, ROC AUC, and mean predicted risk minus the observed correction rate.
RISK_QUALITY_SQL = """
WITH truth AS (
    SELECT sku_id, order_id, orderdate_utc,
           first(sales ORDER BY ingest_seq)
               IS DISTINCT FROM first(sales ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq) AS corrected
    FROM sales_ingestions WHERE orderdate_utc BETWEEN DATE '2025-01-22' AND DATE '2025-01-31'
    GROUP BY sku_id, order_id, orderdate_utc
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY risk) + (count(*) OVER (PARTITION BY risk) - 1) / 2 AS place FROM result
)
SELECT (SELECT count(*) FROM (FROM truth EXCEPT SELECT * EXCLUDE risk FROM result WHERE risk BETWEEN 0 AND 1))
           + abs(count(*) - (SELECT count(*) FROM truth)),
       (avg(place) FILTER (corrected) - (count(*) FILTER (corrected) + 1) / 2) / count(*) FILTER (NOT corrected),
       avg(risk) - avg(corrected::INT)
FROM ranked
"""

# Returns the invalid or missing row count and the held-out log-price MAE relative to a training-mean baseline.
PRICE_ERROR_SQL = """
WITH priced AS (
    SELECT sku_id, price, sku_id % 5 = 0 AS held_out FROM product WHERE price > 0
),
wanted AS (
    SELECT sku_id, price FROM priced WHERE held_out
    UNION ALL
    SELECT sku_id, price FROM latest_listing WHERE price IS NULL
),
estimated AS (
    SELECT sku_id, price FROM result WHERE est_price > 0 AND isfinite(est_price)
)
SELECT (SELECT count(*) FROM (FROM wanted EXCEPT FROM estimated))
           + abs(count(*) - (SELECT count(*) FROM wanted)),
       avg(abs(ln(price / est_price))) / avg(abs(ln(price) - (SELECT avg(ln(price)) FROM priced WHERE NOT held_out)))
FROM result
"""

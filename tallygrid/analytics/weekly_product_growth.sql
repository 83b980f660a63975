WITH weekly AS (
    SELECT sku_id, price, date_trunc('week', date_id)::DATE AS week_start, sum(units)::BIGINT AS units
    FROM product_day GROUP BY ALL
)
SELECT sku_id, week_start, units, lag(units) OVER (PARTITION BY sku_id ORDER BY week_start) AS prior_units,
       CASE WHEN prior_units > 0 THEN (units - prior_units) / prior_units END AS growth,
       price * (units - prior_units) AS revenue_change
FROM weekly
QUALIFY prior_units IS NOT NULL

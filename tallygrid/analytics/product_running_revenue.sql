SELECT sku_id, date_id, units,
       (sum(units) FILTER (date_id >= DATE '2025-01-01') OVER by_day)::BIGINT AS units_to_date,
       price * units_to_date AS revenue_to_date,
       sum(units) OVER (by_day ROWS 6 PRECEDING) / 7 AS avg_units_7d
FROM product_day
WINDOW by_day AS (PARTITION BY sku_id ORDER BY date_id)
QUALIFY date_id BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'

WITH placed AS (
    SELECT *, unnest(['sku_week', 'sku', 'day', 'week', 'total']) AS level FROM january_cell
),
per_product AS (
    SELECT level, sku_id AS sku,
           CASE
               WHEN level = 'day' THEN date_id
               WHEN level LIKE '%week' THEN date_trunc('week', date_id)::DATE
           END AS period_start,
           sum(units) AS sold, count(*) FILTER (units = 0) AS idle, price * sum(units) AS earned
    FROM placed GROUP BY level, sku_id, price, period_start
)
SELECT level, CASE WHEN level LIKE 'sku%' THEN sku END AS sku_id, period_start,
       sum(sold)::BIGINT AS units, sum(idle)::BIGINT AS zero_cells, sum(earned) AS revenue
FROM per_product GROUP BY ALL

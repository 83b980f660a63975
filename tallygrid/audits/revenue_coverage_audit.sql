WITH wanted AS (
    SELECT sku_id::VARCHAR AS sku_id, DATE '2024-11-18' + unnest(range(7))::INT AS date_id, true AS expected
    FROM product
),
present AS (
    SELECT sku_id, date_id, count(*) AS copies FROM old_revenue_sql GROUP BY ALL
)
SELECT sku_id, date_id, coalesce(copies, 0) AS row_count,
       CASE WHEN expected IS NULL THEN 'unexpected' WHEN copies IS NULL THEN 'missing' ELSE 'repeated' END AS finding
FROM wanted FULL JOIN present USING (sku_id, date_id)
WHERE expected IS NULL OR copies IS DISTINCT FROM 1

WITH listed AS (
    SELECT sku_id, price FROM products
    WHERE sku_id IS NOT NULL AND coalesce(insert_timestamp_utc < TIMESTAMPTZ '2024-11-25 00:00:00+00', true)
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq) = 1
),
usable AS (
    SELECT * REPLACE (try_cast(regexp_extract(sku_id, '^ *([0-9]+)(\.0)? *$', 1) AS BIGINT) AS sku_id)
    FROM (SELECT 'csv' AS origin, * FROM old_revenue_csv UNION ALL SELECT 'sql', * FROM old_revenue_sql)
    WHERE sales IS NOT NULL
),
salvaged AS (
    SELECT sku_id, date_id, sales AS units, origin, count(DISTINCT sales) OVER cell > 1 AS disputed
    FROM usable
    WINDOW cell AS (PARTITION BY sku_id, date_id)
    QUALIFY row_number() OVER (cell ORDER BY insert_timestamp_utc DESC NULLS LAST, origin, sales) = 1
)
SELECT sku_id::VARCHAR AS sku_id, date_id, price, coalesce(units, 0) AS sales, price * coalesce(units, 0) AS revenue,
       coalesce(origin, 'filled') AS origin, coalesce(disputed, false) AS disputed
FROM (SELECT *, DATE '2024-11-18' + unnest(range(7))::INT AS date_id FROM listed)
LEFT JOIN salvaged USING (sku_id, date_id)

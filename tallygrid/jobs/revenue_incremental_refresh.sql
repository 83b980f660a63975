WITH touched AS (
    SELECT sku_id::VARCHAR AS sku_id, orderdate_utc AS date_id,
           max(
               (insert_timestamp_utc >= TIMESTAMPTZ '2025-02-01 00:00:00+00')::INT
               + (insert_timestamp_utc >= TIMESTAMPTZ '2025-02-08 00:00:00+00')::INT
           ) AS batch
    FROM sales_ingestions GROUP BY ALL
)
SELECT sku_id, date_id, price, sales, revenue, coalesce(batch, 0) AS last_batch
FROM report LEFT JOIN touched USING (sku_id, date_id)

SELECT sku_id::VARCHAR AS sku_id, date_id, price, coalesce(units, 0) AS sales, price * coalesce(units, 0) AS revenue,
       CASE
           WHEN insert_timestamp_utc >= TIMESTAMPTZ '2025-01-16 00:00:00+00' THEN 2
           WHEN insert_timestamp_utc >= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
           ELSE 0
       END AS price_batch
FROM (SELECT *, DATE '2025-01-01' + unnest(range(31))::INT AS date_id FROM latest_listing)
LEFT JOIN sku_day USING (sku_id, date_id)

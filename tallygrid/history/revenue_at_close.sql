SELECT sku_id::VARCHAR AS sku_id, date_id, price, coalesce(units, 0) AS sales, price * coalesce(units, 0) AS revenue
FROM (
    SELECT sku_id, price, DATE '2025-01-01' + unnest(range(31))::INT AS date_id
    FROM products WHERE coalesce(insert_timestamp_utc < TIMESTAMPTZ '2025-02-01 00:00:00+00', true)
)
LEFT JOIN closed_sku_day USING (sku_id, date_id)

WITH winner AS (
    SELECT * FROM sound_row WHERE source = 'sales'
    QUALIFY row_number() OVER (PARTITION BY sku_id, order_id, day_text ORDER BY stamp_text DESC, file_id, row_no) = 1
),
sold AS (
    SELECT sku_id, orderdate_utc AS date_id, sum(sales)::BIGINT AS units FROM winner GROUP BY ALL
),
cell AS (
    SELECT sku_id, price, DATE '2025-01-01' + unnest(range(31))::INT AS date_id FROM sound_row WHERE source = 'product'
)
SELECT sku_id::VARCHAR AS sku_id, date_id, price, coalesce(units, 0) AS sales, price * coalesce(units, 0) AS revenue
FROM cell LEFT JOIN sold USING (sku_id, date_id)

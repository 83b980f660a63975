SELECT sku_id, sku_description, price, insert_timestamp_utc,
       max(price) FILTER (file_id IS NULL) OVER same_sku AS old_price,
       CASE
           WHEN file_id IS NULL THEN 'kept'
           WHEN bool_or(file_id IS NULL) OVER same_sku THEN 'updated'
           ELSE 'inserted'
       END AS action
FROM (FROM latest_listing UNION ALL BY NAME FROM sound_row WHERE source = 'product')
WINDOW same_sku AS (PARTITION BY sku_id)
QUALIFY row_number() OVER (same_sku ORDER BY insert_timestamp_utc DESC NULLS LAST, file_id NULLS FIRST, row_no) = 1

SELECT sku_id, order_id, orderdate_utc, sales, insert_timestamp_utc,
       CASE
           WHEN file_id IS NULL THEN 'kept'
           WHEN bool_or(file_id IS NULL) OVER same_sale THEN 'updated'
           ELSE 'inserted'
       END AS action
FROM (FROM sale UNION ALL BY NAME FROM sound_row WHERE source = 'sales' AND orderdate_utc IS NOT NULL)
WINDOW same_sale AS (PARTITION BY sku_id, order_id, orderdate_utc)
QUALIFY row_number() OVER (same_sale ORDER BY insert_timestamp_utc DESC NULLS LAST, file_id NULLS FIRST, row_no) = 1

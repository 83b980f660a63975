SELECT sku_id, order_id, orderdate_utc, sales, insert_timestamp_utc, ingest_seq, count(*) OVER same_sale AS ingestions
FROM sales_ingestions
WINDOW same_sale AS (PARTITION BY sku_id, order_id, orderdate_utc)
QUALIFY row_number() OVER (same_sale ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq) = 1

SELECT i.ingest_seq, s.ingest_seq AS winner_seq,
       CASE
           WHEN i.ingest_seq <> s.ingest_seq THEN 'superseded'
           WHEN i.orderdate_utc IS NULL THEN 'no_date'
           WHEN i.orderdate_utc NOT IN (FROM january) THEN 'out_of_period'
           WHEN NOT EXISTS (FROM product WHERE product.sku_id = i.sku_id) THEN 'unknown_sku'
           WHEN i.sales IS NULL THEN 'no_quantity'
           ELSE 'counted'
       END AS disposition
FROM sales_ingestions i
JOIN sale s
    ON i.sku_id IS NOT DISTINCT FROM s.sku_id
    AND i.order_id IS NOT DISTINCT FROM s.order_id
    AND i.orderdate_utc IS NOT DISTINCT FROM s.orderdate_utc

SELECT row_number() OVER (ORDER BY sku_id NULLS FIRST, date_id, ingest_seq) AS row_no,
       sku_id, date_id, price, sales, revenue
FROM report

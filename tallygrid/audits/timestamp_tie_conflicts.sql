WITH tied AS (
    SELECT * FROM sales_ingestions
    QUALIFY rank() OVER (PARTITION BY sku_id, order_id, orderdate_utc ORDER BY insert_timestamp_utc DESC NULLS LAST) = 1
)
SELECT sku_id, order_id, orderdate_utc, insert_timestamp_utc, count(*) AS tied_rows,
       first(sales ORDER BY ingest_seq) AS kept_sales, min(sales) AS min_sales, max(sales) AS max_sales
FROM tied
GROUP BY ALL HAVING count(DISTINCT coalesce(sales::VARCHAR, 'null')) > 1

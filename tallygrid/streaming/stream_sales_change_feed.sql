WITH accepted AS (
    SELECT *, coalesce(insert_timestamp_utc, TIMESTAMPTZ '-infinity') AS version FROM sales_ingestions
    QUALIFY coalesce(version > max(version) OVER (
        PARTITION BY sku_id, order_id, orderdate_utc ORDER BY ingest_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT ingest_seq, sku_id, order_id, orderdate_utc,
       if(row_number() OVER arrival = 1, 'insert', 'update') AS change_type,
       lag(sales) OVER arrival AS old_sales, sales AS new_sales, coalesce(sales, 0) - coalesce(old_sales, 0) AS delta
FROM accepted
WINDOW arrival AS (PARTITION BY sku_id, order_id, orderdate_utc ORDER BY ingest_seq)
QUALIFY change_type = 'insert' OR old_sales IS DISTINCT FROM sales

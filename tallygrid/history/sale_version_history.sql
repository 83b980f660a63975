WITH kept AS (
    SELECT * FROM sales_ingestions
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc, insert_timestamp_utc ORDER BY ingest_seq
    ) = 1
),
change AS (
    SELECT * FROM kept
    WINDOW in_time AS (PARTITION BY sku_id, order_id, orderdate_utc ORDER BY insert_timestamp_utc NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR sales IS DISTINCT FROM lag(sales) OVER in_time
)
SELECT sku_id, order_id, orderdate_utc, (row_number() OVER versions)::INT AS version_no, sales,
       insert_timestamp_utc AS valid_from, lead(insert_timestamp_utc) OVER versions AS valid_to,
       lead(ingest_seq) OVER versions IS NULL AS is_current
FROM change
WINDOW versions AS (PARTITION BY sku_id, order_id, orderdate_utc ORDER BY insert_timestamp_utc NULLS FIRST)

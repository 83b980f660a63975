WITH cell AS (
    SELECT 'products' AS table_name,
           unnest(['sku_id', 'sku_description', 'price', 'insert_timestamp_utc']) AS column_name,
           unnest([sku_id::VARCHAR, sku_description, if(price = 0, '0', price::VARCHAR),
                   epoch_us(insert_timestamp_utc)::VARCHAR]) AS value,
           ingest_seq
    FROM (FROM products UNION ALL BY NAME SELECT NULL AS ingest_seq)
    UNION ALL
    SELECT 'sales_ingestions',
           unnest(['sku_id', 'order_id', 'sales', 'orderdate_utc', 'insert_timestamp_utc']),
           unnest([sku_id::VARCHAR, order_id, sales::VARCHAR, orderdate_utc::VARCHAR,
                   epoch_us(insert_timestamp_utc)::VARCHAR]),
           ingest_seq
    -- The added row counts for nothing, but keeps the columns of an empty table in the result.
    FROM (FROM sales_ingestions UNION ALL BY NAME SELECT NULL AS ingest_seq)
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(n) FILTER (value IS NULL)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT table_name, column_name, value, count(ingest_seq) AS n FROM cell GROUP BY ALL)
GROUP BY ALL

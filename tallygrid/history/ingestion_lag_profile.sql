WITH first_seen AS (
    SELECT orderdate_utc AS date_id,
           floor((epoch_us(min(insert_timestamp_utc)) - epoch_us(orderdate_utc)) / 1e6)::BIGINT AS seconds
    FROM sales_ingestions WHERE orderdate_utc IN (FROM january) AND insert_timestamp_utc IS NOT NULL
    GROUP BY sku_id, order_id, orderdate_utc
)
SELECT date_id, count(*) AS sale_count, count(*) FILTER (seconds >= 172800) AS late_count,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds
FROM first_seen GROUP BY date_id

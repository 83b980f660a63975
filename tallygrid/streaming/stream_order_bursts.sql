WITH paused AS (
    SELECT order_id, insert_timestamp_utc AS stamp,
           stamp > lag(stamp) OVER (PARTITION BY order_id ORDER BY stamp) + INTERVAL 30 MINUTE AS after_pause
    FROM sales_ingestions WHERE order_id <> '' AND insert_timestamp_utc IS NOT NULL
)
SELECT order_id, min(stamp) AS first_stamp, max(stamp) AS last_stamp, count(*) AS ingestions
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY order_id ORDER BY stamp) AS burst FROM paused)
GROUP BY order_id, burst HAVING count(*) >= 5 AND min(stamp) < max(stamp)

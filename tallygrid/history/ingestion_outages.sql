WITH gap AS (
    SELECT lag(insert_timestamp_utc) OVER (ORDER BY insert_timestamp_utc) AS gap_start, insert_timestamp_utc AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM sales_ingestions WHERE insert_timestamp_utc IS NOT NULL
    QUALIFY gap_seconds >= 3600
)
SELECT gap_start, gap_end, gap_seconds, count(*) AS catch_up_rows
FROM gap JOIN sales_ingestions ON insert_timestamp_utc >= gap_end AND insert_timestamp_utc < gap_end + INTERVAL 1 HOUR
GROUP BY ALL

SELECT sku_id, (insert_timestamp_utc AT TIME ZONE 'UTC')::DATE AS alert_day,
       count(*) AS ingestions, min(insert_timestamp_utc) AS first_stamp
FROM sales_ingestions i
WHERE sku_id IS NOT NULL AND insert_timestamp_utc IS NOT NULL AND NOT EXISTS (
    FROM products p
    WHERE p.sku_id = i.sku_id AND coalesce(p.insert_timestamp_utc <= i.insert_timestamp_utc + INTERVAL 24 HOUR, true)
)
GROUP BY ALL

SELECT to_timestamp(900 * (floor(epoch_us(insert_timestamp_utc) / 900e6) - quarters_back)) AS window_start,
       count(*) AS ingestions,
       count(*) FILTER (epoch_us(insert_timestamp_utc) >= epoch_us(orderdate_utc + 2)) AS late_rows,
       count(*) FILTER (sku_id IS NULL OR order_id IS NULL OR sales IS NULL OR orderdate_utc IS NULL) AS incomplete_rows
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM sales_ingestions WHERE insert_timestamp_utc IS NOT NULL)
GROUP BY window_start

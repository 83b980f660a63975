SELECT sku_id, order_id, count(*) AS day_count, min(orderdate_utc) AS first_day, max(orderdate_utc) AS last_day,
       first(orderdate_utc ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq) AS latest_day,
       coalesce(sum(sales), 0)::BIGINT AS units,
       units - coalesce(first(sales ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq), 0) AS stale_units
FROM sale WHERE sku_id IS NOT NULL AND orderdate_utc IS NOT NULL AND order_id <> ''
GROUP BY sku_id, order_id HAVING count(*) > 1

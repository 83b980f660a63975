WITH listing AS (
    SELECT sku_id, insert_timestamp_utc AS changed_at, CASE WHEN isfinite(price) THEN price END AS new_price
    FROM products WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id, changed_at ORDER BY ingest_seq) = 1
),
change AS (
    SELECT sku_id, changed_at, (changed_at AT TIME ZONE 'UTC')::DATE AS changed_on,
           lag(new_price) OVER in_time AS old_price, new_price
    FROM listing
    WINDOW in_time AS (PARTITION BY sku_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER in_time > 1 AND old_price IS DISTINCT FROM new_price
)
SELECT sku_id, changed_at, changed_on, old_price, new_price,
       coalesce(sum(units) FILTER (changed_on - date_id BETWEEN 1 AND 7), 0)::BIGINT AS units_before,
       coalesce(sum(units) FILTER (date_id - changed_on BETWEEN 1 AND 7), 0)::BIGINT AS units_after
FROM change LEFT JOIN sku_day USING (sku_id)
WHERE changed_on IN (FROM january)
GROUP BY ALL

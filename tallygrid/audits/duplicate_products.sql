WITH listing AS (
    SELECT sku_id, CASE WHEN isfinite(price) THEN price END AS listed_price,
           ingest_seq IN (SELECT ingest_seq FROM latest_listing) AS is_latest
    FROM products
)
SELECT sku_id, count(*) AS copies, count(DISTINCT listed_price) AS price_count, price AS latest_price, units,
       units * coalesce(sum(listed_price) FILTER (NOT is_latest), 0) AS extra_revenue
FROM listing JOIN january_total USING (sku_id)
GROUP BY sku_id, price, units HAVING count(*) > 1

SELECT sku_id, count(*) AS sale_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(sales), 0)::BIGINT AS units, min(orderdate_utc) AS first_day, max(orderdate_utc) AS last_day
FROM sale ANTI JOIN product USING (sku_id)
WHERE orderdate_utc IN (FROM january)
GROUP BY sku_id

SELECT order_id, min(orderdate_utc) AS first_day, count(*) AS line_count, count(DISTINCT sku_id) AS sku_count,
       coalesce(sum(sales), 0)::BIGINT AS units, count(*) FILTER (price IS NULL) AS unpriced_lines,
       coalesce(sum(price * sales), 0) AS basket_value
FROM sale LEFT JOIN product USING (sku_id)
WHERE orderdate_utc IN (FROM january) AND order_id <> ''
GROUP BY order_id

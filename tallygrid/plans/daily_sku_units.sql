SELECT sku_id, orderdate_utc AS date_id, count(*) AS sale_count, sum(sales)::BIGINT AS sales
FROM sale WHERE orderdate_utc IN (FROM january)
GROUP BY sku_id, orderdate_utc

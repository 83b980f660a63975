SELECT sku_id, count(*) AS ingestions, coalesce(sum(sales), 0)::BIGINT AS raw_units,
       count(*) FILTER (wins) AS sale_count, coalesce(sum(sales) FILTER (wins), 0)::BIGINT AS units,
       raw_units - units AS excess_units, CASE WHEN units > 0 THEN raw_units / units END AS factor
FROM (SELECT *, ingest_seq IN (SELECT ingest_seq FROM sale) AS wins FROM sales_ingestions)
WHERE orderdate_utc IN (FROM january)
GROUP BY sku_id

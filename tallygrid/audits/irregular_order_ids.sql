SELECT orderdate_utc AS date_id,
       CASE
           WHEN regexp_full_match(coalesce(order_id, ''), ' *') THEN 'missing'
           WHEN order_id LIKE ' %' OR order_id LIKE '% ' THEN 'padded'
           WHEN regexp_matches(order_id, '[^[:ascii:]]') THEN 'non_ascii'
           WHEN regexp_matches(order_id, '[a-z]') THEN 'lower_case'
       END AS flaw,
       count(*) AS ingestions, count(*) FILTER (wins) AS sale_count,
       coalesce(sum(sales) FILTER (wins), 0)::BIGINT AS units
FROM (SELECT *, ingest_seq IN (SELECT ingest_seq FROM sale) AS wins FROM sales_ingestions)
WHERE orderdate_utc IN (FROM january) AND flaw IS NOT NULL
GROUP BY ALL

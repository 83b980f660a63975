SELECT orderdate_utc AS date_id,
       coalesce(nullif(upper(regexp_extract(order_id, '^ *([A-Za-z])', 1)), ''), 'unknown') AS channel,
       count(*) AS sale_count, count(*) FILTER (sales = 0) AS cancelled_sales,
       coalesce(sum(price * sales) FILTER (sales > 0), 0) AS gross_revenue,
       coalesce(-sum(price * sales) FILTER (sales < 0), 0) AS returned_revenue,
       gross_revenue - returned_revenue AS net_revenue
FROM sale LEFT JOIN product USING (sku_id)
WHERE orderdate_utc IN (FROM january)
GROUP BY date_id, channel

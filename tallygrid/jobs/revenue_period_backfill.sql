WITH request AS (
    SELECT period_id,
           CASE WHEN regexp_full_match(period_start, '\d{4}-\d\d-\d\d')
               THEN try_cast(period_start AS DATE)
           END AS first_day,
           CASE WHEN regexp_full_match(period_end, '\d{4}-\d\d-\d\d')
               THEN try_cast(period_end AS DATE)
           END AS last_day,
           first_day IS NOT NULL AND last_day IS NOT NULL AS valid
    FROM report_periods
),
sold AS (
    SELECT period_id, sum(units)::BIGINT AS sales, sum(price * coalesce(units, 0)) AS revenue
    FROM (
        SELECT period_id, sku_id, price, first_day + unnest(range(last_day - first_day + 1))::INT AS date_id
        FROM (SELECT sku_id, price, unnest((SELECT list(request) FROM request), recursive := true) FROM products)
    )
    LEFT JOIN sku_day USING (sku_id, date_id)
    GROUP BY period_id
)
SELECT period_id, if(valid, 'built', 'rejected') AS status,
       CASE WHEN valid THEN greatest(last_day - first_day + 1, 0) * (SELECT count(*) FROM products) END AS rows_written,
       CASE WHEN valid THEN coalesce(sales, 0) END AS sales,
       CASE WHEN valid THEN coalesce(revenue, 0) END AS revenue
FROM request LEFT JOIN sold USING (period_id)

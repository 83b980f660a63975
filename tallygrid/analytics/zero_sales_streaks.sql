SELECT sku_id, min(date_id) AS first_day, max(date_id) AS last_day,
       count(*)::INT AS day_count, count(*) = 31 AS whole_month
FROM (
    SELECT *, day(date_id) - row_number() OVER (PARTITION BY sku_id ORDER BY date_id) AS streak
    FROM january_cell WHERE units = 0
)
GROUP BY sku_id, streak

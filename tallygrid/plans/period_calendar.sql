WITH bounds AS (
    SELECT period_id, try_cast(period_start AS DATE) AS first_day, try_cast(period_end AS DATE) AS last_day
    FROM report_periods
    WHERE regexp_full_match(period_start, '\d{4}-\d\d-\d\d') AND regexp_full_match(period_end, '\d{4}-\d\d-\d\d')
)
SELECT period_id, first_day + day_no - 1 AS date_id, day_no
FROM (SELECT *, unnest(range(1, last_day - first_day + 2))::INT AS day_no FROM bounds)

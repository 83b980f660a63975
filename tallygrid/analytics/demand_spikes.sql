WITH compared AS (
    SELECT *, sum(units) OVER week_before AS total, sum(units::HUGEINT * units) OVER week_before AS squares,
           stddev_pop(units) OVER week_before AS prior_stddev
    FROM product_day
    WINDOW week_before AS (PARTITION BY sku_id ORDER BY date_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT sku_id, date_id, units, total / 7 AS prior_mean, prior_stddev
FROM compared
WHERE date_id IN (FROM january) AND units >= 10 AND 7 * units > total
    AND (7 * units - total) * (7 * units - total) > 9 * (7 * squares - total * total)

WITH fitted AS (
    SELECT sku_id, regr_slope(units, day(date_id)) AS slope, avg(units) AS mean_units,
           CASE WHEN min(units) < max(units) THEN regr_r2(units, day(date_id)) END AS r_squared
    FROM january_cell GROUP BY sku_id
)
SELECT sku_id, if(abs(slope) < 1e-12, 0, slope) AS slope, mean_units, if(r_squared < 1e-12, 0, r_squared) AS r_squared
FROM fitted

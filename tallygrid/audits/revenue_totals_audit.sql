WITH sold AS (
    SELECT date_id, sum(units) AS everything, sum(units) FILTER (product.sku_id IS NULL) AS unlisted
    FROM sku_day LEFT JOIN product ON sku_day.sku_id = product.sku_id GROUP BY date_id
),
reported AS (
    SELECT date_id, sum(sales) AS units FROM report GROUP BY date_id
)
SELECT date_id, coalesce(everything, 0)::BIGINT AS source_units, coalesce(unlisted, 0)::BIGINT AS orphan_units,
       coalesce(units, 0)::BIGINT AS report_units, report_units + orphan_units - source_units AS surplus_units
FROM january LEFT JOIN sold USING (date_id) LEFT JOIN reported USING (date_id)

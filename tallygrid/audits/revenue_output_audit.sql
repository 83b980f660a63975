WITH audited AS (
    SELECT 'old_revenue_sql' AS table_name, * FROM old_revenue_sql
    UNION ALL
    SELECT 'old_revenue_csv', * FROM old_revenue_csv
),
judged AS (
    SELECT table_name,
           NOT coalesce(regexp_full_match(sku_id, '[0-9]+'), false) AS sku_text,
           NOT coalesce(date_id BETWEEN DATE '2024-11-18' AND DATE '2024-11-24', false) AS period,
           price IS NULL OR sales IS NULL OR revenue IS NULL AS null_value,
           price IS NOT NULL AND NOT EXISTS (
               FROM products p WHERE p.sku_id::VARCHAR = audited.sku_id AND CASE
                   WHEN isfinite(p.price) AND isfinite(audited.price)
                       THEN abs(p.price - audited.price) <= 1e-9 * greatest(1, abs(p.price), abs(audited.price))
                   ELSE isinf(p.price) AND p.price = audited.price
               END
           ) AS catalog_price,
           NOT null_value AND NOT CASE
               WHEN isfinite(revenue) AND isfinite(price * sales)
                   THEN abs(revenue - price * sales) <= 1e-9 * greatest(1, abs(revenue), abs(price * sales))
               ELSE isinf(revenue) AND revenue = price * sales
           END AS formula,
           coalesce(insert_timestamp_utc <> mode(insert_timestamp_utc) OVER (PARTITION BY table_name), true)
               AS build_time
    FROM audited
),
checked AS (
    SELECT table_name, unnest(['sku_text', 'period', 'null_value', 'catalog_price', 'formula', 'build_time']) AS rule
    FROM (VALUES ('old_revenue_sql'), ('old_revenue_csv')) AS names(table_name)
)
SELECT table_name, rule, count(broken) AS rows_checked, count(*) FILTER (broken) AS violations
FROM checked
LEFT JOIN (UNPIVOT judged ON COLUMNS(* EXCLUDE table_name) INTO NAME rule VALUE broken) USING (table_name, rule)
GROUP BY ALL

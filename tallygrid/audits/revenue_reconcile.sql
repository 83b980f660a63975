WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, sku_id, date_id ORDER BY sales NULLS FIRST, price NULLS FIRST, revenue NULLS FIRST
    ) AS place
    FROM (SELECT 'sql' AS side, * FROM old_revenue_sql UNION ALL SELECT 'csv', * FROM old_revenue_csv)
),
pair AS (
    SELECT sku_id, date_id,
           any_value(struct_pack(sales, price, revenue)) FILTER (side = 'sql') AS a,
           any_value(struct_pack(sales, price, revenue)) FILTER (side = 'csv') AS b
    FROM ranked GROUP BY sku_id, date_id, place
)
SELECT sku_id, date_id, count(a) AS sql_rows, count(b) AS csv_rows,
       CASE
           WHEN csv_rows = 0 THEN 'only_sql'
           WHEN sql_rows = 0 THEN 'only_csv'
           WHEN sql_rows <> csv_rows THEN 'row_count'
           WHEN bool_or(a.sales IS DISTINCT FROM b.sales) THEN 'sales'
           WHEN bool_or(a.price IS DISTINCT FROM b.price AND coalesce(abs(a.price - b.price) > 0.01, true)) THEN 'price'
           WHEN bool_or(a.revenue IS DISTINCT FROM b.revenue AND coalesce(abs(a.revenue - b.revenue) > 0.01, true))
               THEN 'revenue'
       END AS finding
FROM pair GROUP BY sku_id, date_id HAVING finding IS NOT NULL

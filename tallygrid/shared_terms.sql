-- The terms in which the queries' definitions are written.
WITH sale AS (
    SELECT * FROM sales_ingestions
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq
    ) = 1
),
latest_listing AS (
    SELECT * FROM products WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq) = 1
),
product AS (
    SELECT sku_id, sku_description, CASE WHEN isfinite(price) THEN price END AS price FROM latest_listing
),
january AS (
    SELECT DATE '2025-01-01' + range::INT AS date_id FROM range(31)
),
sku_day AS (
    SELECT sku_id, orderdate_utc AS date_id, coalesce(sum(sales), 0)::BIGINT AS units FROM sale GROUP BY ALL
),
-- Every product on every day of the six whole weeks that lead up to and cover January.
product_day AS (
    SELECT sku_id, date_id, price, coalesce(units, 0) AS units
    FROM (SELECT sku_id, price, DATE '2024-12-23' + unnest(range(42))::INT AS date_id FROM product)
    LEFT JOIN sku_day USING (sku_id, date_id)
),
january_cell AS (
    SELECT * FROM product_day WHERE date_id IN (FROM january)
),
january_total AS (
    SELECT sku_id, price, sum(units)::BIGINT AS units, price * sum(units)::BIGINT AS revenue
    FROM january_cell GROUP BY sku_id, price
),
report AS (
    SELECT ingest_seq, sku_id::VARCHAR AS sku_id, date_id, price,
           coalesce(units, 0) AS sales, price * coalesce(units, 0) AS revenue
    FROM (SELECT *, DATE '2025-01-01' + unnest(range(31))::INT AS date_id FROM products)
    LEFT JOIN sku_day USING (sku_id, date_id)
),
closed_sku_day AS (
    SELECT sku_id, orderdate_utc AS date_id, coalesce(sum(sales), 0)::BIGINT AS units
    FROM (
        SELECT * FROM sales_ingestions
        WHERE coalesce(insert_timestamp_utc < TIMESTAMPTZ '2025-02-01 00:00:00+00', true)
        QUALIFY row_number() OVER (
            PARTITION BY sku_id, order_id, orderdate_utc ORDER BY insert_timestamp_utc DESC NULLS LAST, ingest_seq
        ) = 1
    )
    GROUP BY ALL
),
basket_item AS (
    SELECT DISTINCT order_id, sku_id FROM sale WHERE sales > 0 AND sku_id IS NOT NULL AND order_id <> ''
),
sku_baskets AS (
    SELECT sku_id, count(*) AS baskets FROM basket_item GROUP BY ALL
),
sku_pair AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS shared_baskets
    FROM basket_item a JOIN basket_item b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY ALL
),
csv_record AS (
    SELECT source, file_id, record_no, csv_text,
           record_no = min(record_no) OVER (PARTITION BY source, file_id) AS is_header,
           [
               CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
           ] AS fields
    FROM (SELECT 'product' AS source, * FROM product_csv UNION ALL SELECT 'sales', * FROM sales_csv)
),
csv_header AS (
    SELECT source, file_id, fields AS names,
           CASE source
               WHEN 'product' THEN ['sku_id', 'sku_description', 'price', 'insert_timestamp_utc']
               ELSE ['sku_id', 'order_id', 'sales', 'orderdate_utc', 'insert_timestamp_utc']
           END AS required,
           list_has_all(names, required) AS header_ok
    FROM csv_record WHERE is_header
),
csv_data AS (
    SELECT source, file_id, row_number() OVER (PARTITION BY source, file_id ORDER BY record_no) AS row_no, fields
    FROM csv_record WHERE NOT is_header AND csv_text <> ''
),
csv_field AS (
    SELECT source, file_id, row_no, field,
           coalesce(fields[len(names) + 1 - list_position(list_reverse(names), field)], '') AS value,
           CASE WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN try_cast(value AS BIGINT) END AS as_integer,
           CASE WHEN regexp_full_match(value, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity) *')
               THEN try_cast(trim(value) AS DOUBLE)
           END AS as_double,
           CASE WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
               THEN try_cast(value AS DATE)
           END AS as_day,
           CASE WHEN value >= '0001' AND regexp_full_match(
                   value, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
               )
               THEN try_cast(value || if(regexp_matches(value, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
           END AS as_instant,
           CASE
               WHEN field IN ('sku_id', 'sales') AND as_integer IS NULL THEN 'error'
               WHEN field = 'price' AND as_double IS NULL THEN 'error'
               WHEN field = 'orderdate_utc' AND as_day IS NULL THEN 'warning'
               WHEN field = 'insert_timestamp_utc' AND as_instant IS NULL THEN 'warning'
           END AS severity
    FROM (SELECT *, unnest(required) AS field FROM csv_data JOIN csv_header USING (source, file_id) WHERE header_ok)
),
csv_row AS (
    SELECT source, file_id, row_no,
           max(as_integer) FILTER (field = 'sku_id') AS sku_id,
           max(value) FILTER (field = 'sku_description') AS sku_description,
           max(as_double) FILTER (field = 'price') AS price,
           max(value) FILTER (field = 'order_id') AS order_id,
           max(as_integer) FILTER (field = 'sales') AS sales,
           max(as_day) FILTER (field = 'orderdate_utc') AS orderdate_utc,
           max(value) FILTER (field = 'orderdate_utc') AS day_text,
           max(as_instant) FILTER (field = 'insert_timestamp_utc') AS insert_timestamp_utc,
           max(value) FILTER (field = 'insert_timestamp_utc') AS stamp_text,
           count(*) FILTER (severity = 'error') = 0 AS numbers_ok
    FROM csv_field GROUP BY source, file_id, row_no
),
sound_row AS (
    SELECT * FROM csv_row QUALIFY bool_and(numbers_ok) OVER (PARTITION BY source, file_id)
)

-- Every catalog row on every day of the period, with the quantity sold and the revenue earned.
-- Parameters: the table names products and ingestions, and the dates period_start and period_end.
WITH sale AS (
    -- The greatest timestamp wins and a tie goes to the first arrival.
    SELECT sku_id, orderdate_utc, max(struct(insert_timestamp_utc, ~ingest_seq, sales)).sales AS quantity
    FROM IDENTIFIER(:ingestions)
    WHERE orderdate_utc BETWEEN :period_start AND :period_end AND sku_id IS NOT NULL
    GROUP BY hash(sku_id, order_id, orderdate_utc), sku_id, order_id, orderdate_utc
),
sku_day AS (
    SELECT
        sku_id,
        orderdate_utc,
        CASE WHEN count(quantity) > 0
            THEN coalesce(try_sum(quantity), raise_error('A quantity sum does not fit 64 bits'))
        END AS quantity
    FROM sale
    GROUP BY sku_id, orderdate_utc
),
series AS (
    SELECT sku_id, map_from_entries(sort_array(collect_list(struct(orderdate_utc, quantity)))) AS quantity_by_day
    FROM sku_day
    GROUP BY sku_id
),
item AS (
    -- The null-safe comparison lets Spark split a SKU that floods the catalog.
    SELECT /*+ REPARTITION(:tasks) */ listed.sku_id, listed.price, series.quantity_by_day
    FROM IDENTIFIER(:products) AS listed
    LEFT JOIN series ON listed.sku_id <=> series.sku_id
),
cell AS (
    -- Days are generated last, so the dense rows are never shuffled.
    SELECT sku_id, price, date_id, coalesce(try_element_at(quantity_by_day, date_id), 0) AS sales
    FROM item
    LATERAL VIEW explode(
        CASE WHEN :period_start <= :period_end THEN sequence(:period_start, :period_end) END
    ) days AS date_id
)
SELECT string(sku_id) AS sku_id, date_id, price, sales, price * sales AS revenue
FROM cell

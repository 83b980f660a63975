WITH RECURSIVE partners AS (
    SELECT sku_a AS sku_id, list(sku_b) AS often_with FROM sku_pair WHERE shared_baskets >= 5 GROUP BY sku_a
),
held(order_id, items) AS (
    SELECT order_id, [sku_id] FROM basket_item
    UNION ALL
    -- A set can only be frequent if all of its pairs are.
    SELECT order_id, list_append(items, sku_id)
    FROM held JOIN basket_item USING (order_id) JOIN partners USING (sku_id)
    WHERE len(items) < 5 AND sku_id > items[-1] AND list_has_all(often_with, items)
)
SELECT array_to_string(items, ',') AS skus, len(items)::INT AS set_size, count(*) AS basket_count
FROM held WHERE len(items) >= 3
GROUP BY items HAVING count(*) >= 5

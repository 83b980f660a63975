WITH RECURSIVE link AS (
    SELECT sku_a, sku_b
    FROM sku_pair JOIN sku_baskets a ON a.sku_id = sku_a JOIN sku_baskets b ON b.sku_id = sku_b
    WHERE shared_baskets >= 2 AND 20 * shared_baskets >= a.baskets + b.baskets - shared_baskets
),
reached(sku_id, other) AS (
    SELECT sku_id, sku_id FROM sku_baskets
    UNION
    SELECT sku_b, other FROM reached JOIN link ON sku_a = sku_id WHERE other < sku_b
)
SELECT sku_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY sku_id

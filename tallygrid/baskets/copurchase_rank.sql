WITH RECURSIVE link AS (
    SELECT sku_a, sku_b, shared_baskets / sum(shared_baskets) OVER (PARTITION BY sku_a) AS share,
           count(DISTINCT sku_a) OVER () AS nodes
    FROM sku_pair WHERE shared_baskets >= 2
),
scored(iteration, sku_id, neighbours, score) AS (
    SELECT 0, sku_a, count(*), 1 / nodes FROM link GROUP BY sku_a, nodes
    UNION ALL
    SELECT iteration + 1, sku_b, count(*), 0.15::DOUBLE / nodes + 0.85 * sum(score * share)
    FROM scored JOIN link ON sku_a = sku_id WHERE iteration < 20
    GROUP BY iteration, sku_b, nodes
)
SELECT sku_id, neighbours, score FROM scored WHERE iteration = 20

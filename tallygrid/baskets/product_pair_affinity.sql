SELECT sku_a, sku_b, shared_baskets,
       shared_baskets / a.baskets AS confidence_ab, shared_baskets / b.baskets AS confidence_ba,
       shared_baskets * (SELECT count(DISTINCT order_id) FROM basket_item) / (a.baskets * b.baskets) AS lift
FROM sku_pair JOIN sku_baskets a ON a.sku_id = sku_a JOIN sku_baskets b ON b.sku_id = sku_b
WHERE sku_a < sku_b AND shared_baskets >= 3

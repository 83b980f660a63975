SELECT date_id, (row_number() OVER (PARTITION BY date_id ORDER BY revenue DESC, sku_id))::INT AS rank_no,
       sku_id, sku_description, units, revenue, revenue / sum(revenue) OVER (PARTITION BY date_id) AS day_share
FROM (SELECT *, price * units AS revenue FROM january_cell) JOIN product USING (sku_id)
WHERE revenue > 0
QUALIFY rank_no <= 10

WITH ranked AS (
    SELECT sku_id, row_number() OVER best_first AS rank_no,
           sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share,
           coalesce(sum(revenue) OVER (best_first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               / sum(revenue) OVER () AS share_above
    FROM january_total WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, sku_id)
)
SELECT sku_id, units, revenue, rank_no, cumulative_share,
       CASE
           WHEN rank_no IS NULL THEN 'none' WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C'
       END AS abc_class
FROM january_total LEFT JOIN ranked USING (sku_id)

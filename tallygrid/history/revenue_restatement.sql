SELECT sku_id, date_id, coalesce(closed.units, 0) AS closed_units, cell.units AS current_units,
       current_units - closed_units AS unit_change, price * unit_change AS revenue_change
FROM january_cell cell LEFT JOIN closed_sku_day closed USING (sku_id, date_id)
WHERE unit_change <> 0

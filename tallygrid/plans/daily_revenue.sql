SELECT sku_id, date_id, price, sales, revenue FROM report

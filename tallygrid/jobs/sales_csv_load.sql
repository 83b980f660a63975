SELECT file_id, row_no, sku_id, order_id, sales, orderdate_utc, insert_timestamp_utc
FROM sound_row WHERE source = 'sales'

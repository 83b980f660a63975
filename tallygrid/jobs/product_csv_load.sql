SELECT file_id, row_no, sku_id, sku_description, price, insert_timestamp_utc
FROM sound_row WHERE source = 'product'

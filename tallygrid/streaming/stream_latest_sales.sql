SELECT sku_id, order_id, orderdate_utc, sales, insert_timestamp_utc, ingest_seq FROM sale

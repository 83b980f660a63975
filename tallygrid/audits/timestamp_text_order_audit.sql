WITH winners AS (
    SELECT sku_id, order_id, day_text,
           first(sound_row ORDER BY stamp_text DESC, file_id, row_no) AS by_text,
           first(sound_row ORDER BY insert_timestamp_utc DESC NULLS LAST, file_id, row_no) AS by_time
    FROM sound_row WHERE source = 'sales' GROUP BY sku_id, order_id, day_text
)
SELECT sku_id, order_id, day_text AS orderdate_utc, by_text.stamp_text AS text_stamp, by_time.stamp_text AS time_stamp,
       by_text.sales AS text_sales, by_time.sales AS time_sales
FROM winners WHERE by_text.file_id <> by_time.file_id OR by_text.row_no <> by_time.row_no

SELECT cell.sku_id, date_id, CASE WHEN isfinite(known.price) THEN known.price END AS price, units,
       CASE WHEN isfinite(known.price) THEN known.price * units END AS revenue
FROM january_cell cell
LEFT JOIN products known
    ON known.sku_id = cell.sku_id AND coalesce(epoch_us(known.insert_timestamp_utc) < epoch_us(date_id + 1), true)
QUALIFY row_number() OVER (
    PARTITION BY cell.sku_id, date_id ORDER BY known.insert_timestamp_utc DESC NULLS LAST, known.ingest_seq
) = 1

WITH loaded AS (
    SELECT file_id, count(*) AS records, sum(sales)::BIGINT AS units, max(insert_timestamp_utc) AS newest_stamp
    FROM csv_row WHERE source = 'sales' AND numbers_ok AND orderdate_utc IS NOT NULL GROUP BY file_id
),
delivered AS (
    SELECT file_id, count(*) AS records FROM csv_data WHERE source = 'sales' GROUP BY file_id
)
SELECT file_id, header_ok, coalesce(loaded.records, 0) AS loaded_rows,
       coalesce(delivered.records, 0) - loaded_rows AS quarantined_rows,
       coalesce(units, 0) AS loaded_units, newest_stamp
FROM csv_header LEFT JOIN loaded USING (file_id) LEFT JOIN delivered USING (file_id)
WHERE source = 'sales'

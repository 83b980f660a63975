SELECT source, file_id,
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(names, name)], ', '), '')
           AS missing_columns,
       len([name FOR name IN names IF NOT list_contains(required, name)])::INT AS extra_columns,
       header_ok, coalesce(records, 0) AS data_rows
FROM csv_header
LEFT JOIN (SELECT source, file_id, count(*) AS records FROM csv_data GROUP BY ALL) USING (source, file_id)

SELECT source, file_id, row_no, field, value, severity FROM csv_field WHERE severity IS NOT NULL

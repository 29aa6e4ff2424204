SELECT line_id, file_name, reason, column_name, line_text FROM ${classified_csv_lines} WHERE status = 'bad'

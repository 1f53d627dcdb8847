WITH @clean_backlog, @export_lines
SELECT drop_id, line_no, tenant, line FROM export_lines WHERE is_csv

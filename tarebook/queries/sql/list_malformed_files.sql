WITH @csv_files
SELECT file_id, file_path, defect, defect_row_no FROM csv_defects JOIN inbox_files USING (file_id)

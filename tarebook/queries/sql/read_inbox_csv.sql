WITH @csv_files
SELECT * FROM csv_records

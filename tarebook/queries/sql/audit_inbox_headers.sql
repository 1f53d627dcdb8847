WITH @pending, @csv_files, @base_list, @layouts, @header_findings
SELECT * FROM header_findings

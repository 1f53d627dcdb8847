WITH @newest_files, @merged,
weighings AS (SELECT * FROM (SELECT tenant FROM accepted) LEFT JOIN merged USING (tenant)),
@tenant_report
SELECT * FROM tenant_report

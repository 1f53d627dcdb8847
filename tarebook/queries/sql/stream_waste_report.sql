WITH @clean_backlog, @merged,
weighings AS (SELECT * FROM merged),
@tenant_report
SELECT * FROM tenant_report

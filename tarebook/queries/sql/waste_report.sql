WITH weighings AS (SELECT * FROM weighing_history),
@tenant_report
SELECT * FROM tenant_report

WITH @clean_backlog
SELECT drop_id, tenant, records, verdict FROM verdicts

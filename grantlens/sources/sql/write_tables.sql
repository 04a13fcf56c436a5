-- Row counts of the four tables as written: every loaded row is kept.
SELECT 'employees' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM employees
UNION ALL SELECT 'applications', CAST(count(*) AS BIGINT) FROM applications
UNION ALL SELECT 'entitlements', CAST(count(*) AS BIGINT) FROM entitlements
UNION ALL SELECT 'access_assignments', CAST(count(*) AS BIGINT) FROM access_assignments

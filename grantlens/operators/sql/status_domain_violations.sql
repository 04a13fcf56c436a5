-- Status texts outside the allowed sets.
SELECT 'employees' AS table_name, status AS status_value, CAST(count(*) AS BIGINT) AS row_count
FROM employees WHERE status IS NOT NULL AND status NOT IN ('active', 'leaver', 'mover') GROUP BY status
UNION ALL SELECT 'applications', status, CAST(count(*) AS BIGINT)
FROM applications WHERE status IS NOT NULL AND status NOT IN ('active', 'retired') GROUP BY status

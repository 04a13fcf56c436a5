-- Primary-key values carried by two or more rows.
SELECT 'employees' AS table_name, CAST(employee_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1
UNION ALL SELECT 'applications', CAST(app_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM applications WHERE app_id IS NOT NULL GROUP BY app_id HAVING count(*) > 1
UNION ALL SELECT 'entitlements', CAST(entitlement_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM entitlements WHERE entitlement_id IS NOT NULL GROUP BY entitlement_id HAVING count(*) > 1
UNION ALL SELECT 'access_assignments', CAST(employee_id AS VARCHAR) || '|' || CAST(entitlement_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM access_assignments WHERE employee_id IS NOT NULL AND entitlement_id IS NOT NULL
GROUP BY employee_id, entitlement_id HAVING count(*) > 1

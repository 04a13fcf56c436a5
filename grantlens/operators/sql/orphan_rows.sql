-- Foreign-key values matching no parent key, with their row counts.
SELECT 'entitlements' AS table_name, 'app_id' AS column_name, CAST(app_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM entitlements WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT app_id FROM applications WHERE app_id IS NOT NULL) GROUP BY app_id
UNION ALL SELECT 'access_assignments', 'employee_id', employee_id, CAST(count(*) AS BIGINT)
FROM access_assignments WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL SELECT 'access_assignments', 'entitlement_id', entitlement_id, CAST(count(*) AS BIGINT)
FROM access_assignments WHERE entitlement_id IS NOT NULL AND entitlement_id NOT IN (SELECT entitlement_id FROM entitlements WHERE entitlement_id IS NOT NULL) GROUP BY entitlement_id

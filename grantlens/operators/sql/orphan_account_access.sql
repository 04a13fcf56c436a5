-- Assignment pairs whose employee id has no HR record, with entitlement and application names.
WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments),
p AS (SELECT employee_id, entitlement_id, CAST(count(*) AS BIGINT) AS assignment_rows, max(last_used_date) AS last_used_date
      FROM ta WHERE employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY employee_id, entitlement_id)
SELECT p.employee_id, p.entitlement_id, n.entitlement_name, a.app_name, p.assignment_rows, p.last_used_date
FROM p LEFT JOIN entitlements n ON n.entitlement_id = p.entitlement_id LEFT JOIN applications a ON a.app_id = n.app_id

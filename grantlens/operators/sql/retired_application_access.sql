-- Assignments on retired applications, with the holder when the roster knows them.
WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments), te AS (SELECT employee_id, name, status FROM employees)
SELECT a.employee_id, e.name AS employee_name, e.status AS employee_status, p.app_id, p.app_name, n.entitlement_name,
       a.granted_date, a.last_used_date
FROM ta a JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id
LEFT JOIN te e ON e.employee_id = a.employee_id
WHERE p.status = 'retired'

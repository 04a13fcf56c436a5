-- Rows written per audit: the row count of each audit.
SELECT 'leaver_access' AS audit, CAST((SELECT count(*) FROM (WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id)
SELECT employee_id, employee_name, department, leave_date, app_name, entitlement_name, granted_date, last_used_date
FROM det WHERE employee_status = 'leaver'
ORDER BY leave_date DESC NULLS LAST)) AS BIGINT) AS row_count
UNION ALL
SELECT 'dormant_access' AS audit, CAST((SELECT count(*) FROM (WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id)
SELECT employee_id, employee_name, department, app_name, entitlement_name, last_used_date,
       CAST(date_diff('day', last_used_date, DATE '2026-09-01') AS BIGINT) AS days_inactive
FROM det WHERE last_used_date IS NOT NULL AND last_used_date <= DATE '2026-03-05'
ORDER BY days_inactive DESC)) AS BIGINT) AS row_count
UNION ALL
SELECT 'unused_applications' AS audit, CAST((SELECT count(*) FROM (SELECT p.app_id, p.app_name, p.owner_department, p.status AS app_status
FROM applications p
WHERE NOT EXISTS (
  SELECT 1 FROM entitlements n JOIN access_assignments a ON a.entitlement_id = n.entitlement_id
  JOIN employees e ON e.employee_id = a.employee_id
  WHERE n.app_id = p.app_id AND e.status = 'active')
ORDER BY p.app_id)) AS BIGINT) AS row_count
UNION ALL
SELECT 'mover_access' AS audit, CAST((SELECT count(*) FROM (WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id)
SELECT employee_id, employee_name, department AS current_department, owner_department AS app_owner_department,
       app_name, entitlement_name, granted_date
FROM det
WHERE employee_status = 'mover' AND owner_department <> department AND owner_department <> 'IT Ops'
ORDER BY employee_id)) AS BIGINT) AS row_count
UNION ALL
SELECT 'entitlements_per_application' AS audit, CAST((SELECT count(*) FROM (SELECT p.app_id, p.app_name, p.owner_department, CAST(COUNT(n.entitlement_id) AS BIGINT) AS total_entitlements
FROM applications p LEFT JOIN entitlements n ON n.app_id = p.app_id
GROUP BY p.app_id, p.app_name, p.owner_department
ORDER BY total_entitlements DESC)) AS BIGINT) AS row_count

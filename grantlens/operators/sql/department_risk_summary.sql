-- Review counts per current department.
WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date, last_used_date IS NULL AS never_used FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date, a.never_used FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id),
heads AS (SELECT department, count(*) AS employees, count(*) FILTER (WHERE status = 'active') AS active_employees FROM te GROUP BY department),
lv AS (SELECT e.department, count(DISTINCT e.employee_id) AS n FROM te e WHERE e.status = 'leaver' AND e.employee_id IN (SELECT employee_id FROM access_assignments) GROUP BY e.department),
dm AS (SELECT e.department, count(*) AS n FROM ta a JOIN te e ON a.employee_id = e.employee_id WHERE a.last_used_date <= DATE '2026-03-05' GROUP BY e.department),
mv AS (SELECT department, count(*) AS n FROM det WHERE (employee_status = 'mover' AND owner_department <> department AND owner_department <> 'IT Ops') GROUP BY department)
SELECT h.department, CAST(h.employees AS BIGINT) AS employees, CAST(h.active_employees AS BIGINT) AS active_employees,
       CAST(coalesce(lv.n, 0) AS BIGINT) AS leavers_with_access, CAST(coalesce(dm.n, 0) AS BIGINT) AS dormant_assignments,
       CAST(coalesce(mv.n, 0) AS BIGINT) AS mover_issues
FROM heads h LEFT JOIN lv ON h.department IS NOT DISTINCT FROM lv.department
LEFT JOIN dm ON h.department IS NOT DISTINCT FROM dm.department
LEFT JOIN mv ON h.department IS NOT DISTINCT FROM mv.department

-- Review findings per application.
WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date, last_used_date IS NULL AS never_used FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date, a.never_used FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id),
s AS (SELECT app_id, count(*) AS total_rows, count(DISTINCT employee_id) FILTER (WHERE employee_status = 'active') AS active_holders,
        count(*) FILTER (WHERE employee_status = 'leaver') AS leaver_rows,
        count(*) FILTER (WHERE last_used_date <= DATE '2026-03-05') AS dormant_rows,
        count(*) FILTER (WHERE (employee_status = 'mover' AND owner_department <> department AND owner_department <> 'IT Ops')) AS mover_rows FROM det GROUP BY app_id)
SELECT p.app_id, p.app_name, p.status AS app_status, CAST(coalesce(s.total_rows, 0) AS BIGINT) AS total_rows,
       CAST(coalesce(s.active_holders, 0) AS BIGINT) AS active_holders, CAST(coalesce(s.leaver_rows, 0) AS BIGINT) AS leaver_rows,
       CAST(coalesce(s.dormant_rows, 0) AS BIGINT) AS dormant_rows, CAST(coalesce(s.mover_rows, 0) AS BIGINT) AS mover_rows
FROM applications p LEFT JOIN s ON s.app_id = p.app_id

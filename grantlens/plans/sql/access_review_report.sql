-- The review manifest: each section's position, name, risk flag and row count.
SELECT CAST(1 AS INTEGER) AS position, 'Summary' AS section, false AS high_risk, CAST((SELECT count(*) FROM (WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments),
k AS (
  SELECT 1 AS position, 'Total Employees' AS metric, (SELECT COUNT(*) FROM employees) AS value, 'Info' AS risk_level, 'Total employee headcount' AS description
  UNION ALL SELECT 2, 'Active Employees', (SELECT COUNT(*) FROM employees WHERE status = 'active'), 'Info', 'Currently employed staff'
  UNION ALL SELECT 3, 'Leavers with Active Access', (SELECT COUNT(DISTINCT a.employee_id) FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id WHERE e.status = 'leaver'), 'HIGH', 'Former employees holding access'
  UNION ALL SELECT 4, 'Dormant Access (180+ Days)', (SELECT COUNT(*) FROM ta WHERE last_used_date <= DATE '2026-03-05'), 'MEDIUM', 'Access accounts unused in 6+ months'
  UNION ALL SELECT 5, 'Unused Applications', (SELECT COUNT(*) FROM applications p WHERE NOT EXISTS (SELECT 1 FROM entitlements n JOIN access_assignments a ON a.entitlement_id = n.entitlement_id JOIN employees e ON e.employee_id = a.employee_id WHERE n.app_id = p.app_id AND e.status = 'active')), 'LOW', 'Applications with zero active users'
  UNION ALL SELECT 6, 'Mover Privilege Creep Issues', (SELECT COUNT(*) FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id WHERE e.status = 'mover' AND p.owner_department <> e.department AND p.owner_department <> 'IT Ops'), 'MEDIUM', 'Movers retaining old department access')
SELECT metric, CAST(value AS BIGINT) AS count_value, risk_level, description FROM k ORDER BY position)) AS BIGINT) AS row_count
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'Leavers with Access' AS section, true AS high_risk, CAST((SELECT count(*) FROM (WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id)
SELECT employee_id, employee_name AS name, department, leave_date, app_name, entitlement_name, last_used_date
FROM det WHERE employee_status = 'leaver'
ORDER BY leave_date DESC NULLS LAST)) AS BIGINT) AS row_count
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'Unused Access' AS section, false AS high_risk, CAST((SELECT count(*) FROM (WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id)
SELECT employee_id, employee_name AS name, department, app_name, entitlement_name, last_used_date,
       CAST(date_diff('day', last_used_date, DATE '2026-09-01') AS BIGINT) AS days_inactive
FROM det WHERE last_used_date IS NOT NULL AND last_used_date <= DATE '2026-03-05'
ORDER BY days_inactive DESC)) AS BIGINT) AS row_count
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'Cleanup Candidates' AS section, false AS high_risk, CAST((SELECT count(*) FROM (SELECT p.app_id, p.app_name, p.owner_department, p.status AS app_status
FROM applications p
WHERE NOT EXISTS (
  SELECT 1 FROM entitlements n JOIN access_assignments a ON a.entitlement_id = n.entitlement_id
  JOIN employees e ON e.employee_id = a.employee_id
  WHERE n.app_id = p.app_id AND e.status = 'active'))) AS BIGINT) AS row_count
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'Mover Issues' AS section, false AS high_risk, CAST((SELECT count(*) FROM (WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments), det AS (SELECT e.employee_id, e.name AS employee_name, e.department, e.job_title, e.status AS employee_status, e.hire_date, e.leave_date, n.entitlement_id, n.entitlement_name, p.app_id, p.app_name, p.owner_department, p.status AS app_status, a.granted_date, a.last_used_date FROM ta a JOIN te e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id)
SELECT employee_id, employee_name AS name, department AS current_department, owner_department AS app_owner_department,
       app_name, entitlement_name, granted_date
FROM det
WHERE employee_status = 'mover' AND owner_department <> department AND owner_department <> 'IT Ops')) AS BIGINT) AS row_count
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'Proposed Business Roles' AS section, false AS high_risk, CAST((SELECT count(*) FROM (WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active'), hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department), cov AS (SELECT h.department, h.entitlement_name, CAST(COUNT(DISTINCT h.employee_id) AS BIGINT) AS holders, hc.total_employees AS total_dept_employees, COUNT(DISTINCT h.employee_id)::DOUBLE / hc.total_employees::DOUBLE AS coverage_pct FROM hold h JOIN hc ON h.department = hc.department WHERE h.department IS NOT NULL AND h.entitlement_name IS NOT NULL GROUP BY h.department, h.entitlement_name, hc.total_employees), qual AS (SELECT * FROM cov WHERE coverage_pct >= 0.70), defs AS (SELECT department, department || ' Business Role' AS role_name, list_sort(list(entitlement_name)) AS entitlements, COUNT(*) AS role_size FROM qual GROUP BY department), emprole AS (SELECT h.employee_id, h.department, COUNT(DISTINCT h.entitlement_name) AS held FROM hold h JOIN qual q ON h.department = q.department AND h.entitlement_name = q.entitlement_name GROUP BY h.employee_id, h.department), rc AS (SELECT d.department, CAST(COUNT(er.employee_id) AS BIGINT) AS covered_employees, hc.total_employees FROM defs d JOIN hc ON hc.department = d.department LEFT JOIN emprole er ON er.department = d.department AND er.held = d.role_size GROUP BY d.department, hc.total_employees)
SELECT d.department, d.role_name AS proposed_role_name, array_to_string(d.entitlements, ', ') AS entitlements_included,
       CAST(rc.covered_employees AS VARCHAR) || ' / ' || CAST(rc.total_employees AS VARCHAR) || ' employees ('
       || printf('%.1f', (rc.covered_employees::DOUBLE / rc.total_employees::DOUBLE) * 100.0) || '%)' AS employees_covered
FROM defs d JOIN rc ON rc.department = d.department
ORDER BY d.department)) AS BIGINT) AS row_count

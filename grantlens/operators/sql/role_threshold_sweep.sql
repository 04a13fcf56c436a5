-- Role size and coverage per department at thresholds 0.5, 0.6, 0.7, 0.8 and 0.9.
WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active'), hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department), cov AS (SELECT h.department, h.entitlement_name, CAST(COUNT(DISTINCT h.employee_id) AS BIGINT) AS holders, hc.total_employees AS total_dept_employees, COUNT(DISTINCT h.employee_id)::DOUBLE / hc.total_employees::DOUBLE AS coverage_pct FROM hold h JOIN hc ON h.department = hc.department WHERE h.department IS NOT NULL AND h.entitlement_name IS NOT NULL GROUP BY h.department, h.entitlement_name, hc.total_employees),
ths AS (SELECT th::DOUBLE AS th FROM (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) v(th)),
qual AS (SELECT ths.th, cov.department, cov.entitlement_name FROM cov, ths WHERE cov.coverage_pct >= ths.th),
defs AS (SELECT th, department, COUNT(*) AS role_size FROM qual GROUP BY th, department),
emp AS (SELECT q.th, h.employee_id, h.department, COUNT(DISTINCT h.entitlement_name) AS held
        FROM hold h JOIN qual q ON h.department = q.department AND h.entitlement_name = q.entitlement_name
        GROUP BY q.th, h.employee_id, h.department)
SELECT d.th AS threshold, d.department, CAST(d.role_size AS BIGINT) AS role_size,
       CAST(COUNT(e.employee_id) FILTER (WHERE e.held = d.role_size) AS BIGINT) AS covered_employees,
       hc.total_employees
FROM defs d JOIN hc ON hc.department = d.department
LEFT JOIN emp e ON e.th = d.th AND e.department = d.department
GROUP BY d.th, d.department, d.role_size, hc.total_employees
ORDER BY threshold, department

-- Distinct active holders per department and entitlement name over department headcount.
WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active'), hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department), cov AS (SELECT h.department, h.entitlement_name, CAST(COUNT(DISTINCT h.employee_id) AS BIGINT) AS holders, hc.total_employees AS total_dept_employees, COUNT(DISTINCT h.employee_id)::DOUBLE / hc.total_employees::DOUBLE AS coverage_pct FROM hold h JOIN hc ON h.department = hc.department WHERE h.department IS NOT NULL AND h.entitlement_name IS NOT NULL GROUP BY h.department, h.entitlement_name, hc.total_employees)
SELECT department, entitlement_name, holders, total_dept_employees, coverage_pct FROM cov

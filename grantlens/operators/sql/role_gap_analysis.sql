-- Role names each active employee of a department with a role does not hold.
WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active'), hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department), cov AS (SELECT h.department, h.entitlement_name, CAST(COUNT(DISTINCT h.employee_id) AS BIGINT) AS holders, hc.total_employees AS total_dept_employees, COUNT(DISTINCT h.employee_id)::DOUBLE / hc.total_employees::DOUBLE AS coverage_pct FROM hold h JOIN hc ON h.department = hc.department WHERE h.department IS NOT NULL AND h.entitlement_name IS NOT NULL GROUP BY h.department, h.entitlement_name, hc.total_employees), qual AS (SELECT * FROM cov WHERE coverage_pct >= 0.70),
staff AS (SELECT employee_id, department FROM employees WHERE status = 'active' AND department IN (SELECT department FROM qual)),
held AS (SELECT DISTINCT employee_id, department, entitlement_name FROM hold)
SELECT s.employee_id, s.department, q.entitlement_name AS missing_entitlement
FROM staff s JOIN qual q ON q.department = s.department
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.employee_id = s.employee_id AND h.department = s.department AND h.entitlement_name = q.entitlement_name)

-- Proposed roles with their names joined and the share of employees covered.
WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active'), hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department), cov AS (SELECT h.department, h.entitlement_name, CAST(COUNT(DISTINCT h.employee_id) AS BIGINT) AS holders, hc.total_employees AS total_dept_employees, COUNT(DISTINCT h.employee_id)::DOUBLE / hc.total_employees::DOUBLE AS coverage_pct FROM hold h JOIN hc ON h.department = hc.department WHERE h.department IS NOT NULL AND h.entitlement_name IS NOT NULL GROUP BY h.department, h.entitlement_name, hc.total_employees), qual AS (SELECT * FROM cov WHERE coverage_pct >= 0.70), defs AS (SELECT department, department || ' Business Role' AS role_name, list_sort(list(entitlement_name)) AS entitlements, COUNT(*) AS role_size FROM qual GROUP BY department), emprole AS (SELECT h.employee_id, h.department, COUNT(DISTINCT h.entitlement_name) AS held FROM hold h JOIN qual q ON h.department = q.department AND h.entitlement_name = q.entitlement_name GROUP BY h.employee_id, h.department), rc AS (SELECT d.department, CAST(COUNT(er.employee_id) AS BIGINT) AS covered_employees, hc.total_employees FROM defs d JOIN hc ON hc.department = d.department LEFT JOIN emprole er ON er.department = d.department AND er.held = d.role_size GROUP BY d.department, hc.total_employees)
SELECT d.department, d.role_name AS proposed_role_name, array_to_string(d.entitlements, ', ') AS entitlements_included,
       CAST(rc.covered_employees AS VARCHAR) || ' / ' || CAST(rc.total_employees AS VARCHAR) || ' employees ('
       || printf('%.1f', (rc.covered_employees::DOUBLE / rc.total_employees::DOUBLE) * 100.0) || '%)' AS employees_covered
FROM defs d JOIN rc ON rc.department = d.department
ORDER BY d.department

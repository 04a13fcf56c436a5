-- Members of each mined role, the grants it replaces and those that stay direct.
WITH roles AS (WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active'), hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department), cov AS (SELECT h.department, h.entitlement_name, CAST(COUNT(DISTINCT h.employee_id) AS BIGINT) AS holders, hc.total_employees AS total_dept_employees, COUNT(DISTINCT h.employee_id)::DOUBLE / hc.total_employees::DOUBLE AS coverage_pct FROM hold h JOIN hc ON h.department = hc.department WHERE h.department IS NOT NULL AND h.entitlement_name IS NOT NULL GROUP BY h.department, h.entitlement_name, hc.total_employees), qual AS (SELECT * FROM cov WHERE coverage_pct >= 0.70), defs AS (SELECT department, department || ' Business Role' AS role_name, list_sort(list(entitlement_name)) AS entitlements, COUNT(*) AS role_size FROM qual GROUP BY department)
SELECT department, role_name, entitlements FROM defs),
holdings AS (SELECT DISTINCT e.employee_id, e.department, n.entitlement_id, n.entitlement_name
  FROM access_assignments a JOIN employees e USING (employee_id) JOIN entitlements n USING (entitlement_id) WHERE e.status = 'active'),
people AS (SELECT h.employee_id, h.department, list_has_all(list(h.entitlement_name), any_value(r.entitlements)) AS member
  FROM holdings h JOIN roles r USING (department) GROUP BY h.employee_id, h.department),
marked AS (SELECT h.*, p.member, p.member AND coalesce(list_contains(r.entitlements, h.entitlement_name), false) AS by_role
  FROM holdings h JOIN people p USING (employee_id) JOIN roles r ON r.department = h.department)
SELECT r.department, r.role_name, count(DISTINCT m.employee_id) FILTER (WHERE m.member) AS members,
       count(*) FILTER (WHERE m.by_role) AS replaced_grants, count(*) FILTER (WHERE NOT m.by_role) AS direct_grants
FROM roles r JOIN marked m USING (department) GROUP BY r.department, r.role_name

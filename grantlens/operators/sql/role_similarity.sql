-- Pairs of departments whose roles share names.
WITH roles AS (WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active'), hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department), cov AS (SELECT h.department, h.entitlement_name, CAST(COUNT(DISTINCT h.employee_id) AS BIGINT) AS holders, hc.total_employees AS total_dept_employees, COUNT(DISTINCT h.employee_id)::DOUBLE / hc.total_employees::DOUBLE AS coverage_pct FROM hold h JOIN hc ON h.department = hc.department WHERE h.department IS NOT NULL AND h.entitlement_name IS NOT NULL GROUP BY h.department, h.entitlement_name, hc.total_employees), qual AS (SELECT * FROM cov WHERE coverage_pct >= 0.70), defs AS (SELECT department, department || ' Business Role' AS role_name, list_sort(list(entitlement_name)) AS entitlements, COUNT(*) AS role_size FROM qual GROUP BY department)
SELECT department, role_name, entitlements FROM defs),
pairs AS (
  SELECT a.department AS department_a, b.department AS department_b, list_sort(list_intersect(a.entitlements, b.entitlements)) AS shared_entitlements,
         len(a.entitlements) AS size_a, len(b.entitlements) AS size_b
  FROM roles a JOIN roles b ON a.department < b.department)
SELECT department_a, department_b, shared_entitlements, size_a - len(shared_entitlements) AS only_in_a, size_b - len(shared_entitlements) AS only_in_b,
       len(shared_entitlements)::DOUBLE / (size_a + size_b - len(shared_entitlements)) AS similarity
FROM pairs WHERE len(shared_entitlements) > 0

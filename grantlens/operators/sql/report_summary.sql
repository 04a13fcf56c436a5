-- Summary section: the six review counts in position order.
WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments),
k AS (
  SELECT 1 AS position, 'Total Employees' AS metric, (SELECT COUNT(*) FROM employees) AS value, 'Info' AS risk_level, 'Total employee headcount' AS description
  UNION ALL SELECT 2, 'Active Employees', (SELECT COUNT(*) FROM employees WHERE status = 'active'), 'Info', 'Currently employed staff'
  UNION ALL SELECT 3, 'Leavers with Active Access', (SELECT COUNT(DISTINCT a.employee_id) FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id WHERE e.status = 'leaver'), 'HIGH', 'Former employees holding access'
  UNION ALL SELECT 4, 'Dormant Access (180+ Days)', (SELECT COUNT(*) FROM ta WHERE last_used_date <= DATE '2026-03-05'), 'MEDIUM', 'Access accounts unused in 6+ months'
  UNION ALL SELECT 5, 'Unused Applications', (SELECT COUNT(*) FROM applications p WHERE NOT EXISTS (SELECT 1 FROM entitlements n JOIN access_assignments a ON a.entitlement_id = n.entitlement_id JOIN employees e ON e.employee_id = a.employee_id WHERE n.app_id = p.app_id AND e.status = 'active')), 'LOW', 'Applications with zero active users'
  UNION ALL SELECT 6, 'Mover Privilege Creep Issues', (SELECT COUNT(*) FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id WHERE e.status = 'mover' AND p.owner_department <> e.department AND p.owner_department <> 'IT Ops'), 'MEDIUM', 'Movers retaining old department access')
SELECT metric, CAST(value AS BIGINT) AS count_value, risk_level, description FROM k ORDER BY position

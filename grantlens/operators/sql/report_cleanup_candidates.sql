-- Cleanup Candidates section: applications with no active holder.
SELECT p.app_id, p.app_name, p.owner_department, p.status AS app_status
FROM applications p
WHERE NOT EXISTS (
  SELECT 1 FROM entitlements n JOIN access_assignments a ON a.entitlement_id = n.entitlement_id
  JOIN employees e ON e.employee_id = a.employee_id
  WHERE n.app_id = p.app_id AND e.status = 'active')

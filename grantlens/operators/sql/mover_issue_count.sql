-- Mover assignment rows on applications owned outside the current department and IT Ops.
SELECT CAST(COUNT(*) AS BIGINT) AS mover_issues
FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id
JOIN entitlements n ON a.entitlement_id = n.entitlement_id JOIN applications p ON n.app_id = p.app_id
WHERE e.status = 'mover' AND p.owner_department <> e.department AND p.owner_department <> 'IT Ops'

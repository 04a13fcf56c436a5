-- Assignments of active employees with their entitlement name.
WITH hold AS (SELECT e.employee_id, e.department, n.entitlement_id, n.entitlement_name FROM access_assignments a JOIN employees e ON a.employee_id = e.employee_id JOIN entitlements n ON a.entitlement_id = n.entitlement_id WHERE e.status = 'active')
SELECT employee_id, department, entitlement_id, entitlement_name FROM hold

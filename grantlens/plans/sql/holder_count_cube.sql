-- Distinct holders and grants for every combination of the four review attributes.
WITH det AS (
  SELECT e.department, e.status AS employee_status, p.owner_department, p.status AS app_status, a.employee_id, a.entitlement_id
  FROM access_assignments a
  JOIN employees e ON a.employee_id = e.employee_id
  JOIN entitlements n ON a.entitlement_id = n.entitlement_id
  JOIN applications p ON n.app_id = p.app_id)
SELECT list_filter([CASE WHEN grouping(department) = 0 THEN 'department' END,
                    CASE WHEN grouping(employee_status) = 0 THEN 'employee_status' END,
                    CASE WHEN grouping(owner_department) = 0 THEN 'owner_department' END,
                    CASE WHEN grouping(app_status) = 0 THEN 'app_status' END], lambda x: x IS NOT NULL) AS grouped_by,
       department, employee_status, owner_department, app_status,
       count(DISTINCT employee_id) AS holders, count(DISTINCT (employee_id, entitlement_id)) AS grants
FROM det
GROUP BY CUBE (department, employee_status, owner_department, app_status)

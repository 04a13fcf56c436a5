-- Consolidated pairs flagged by any audit, with the reasons.
WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date, last_used_date IS NULL AS never_used FROM access_assignments),
c AS (SELECT employee_id, entitlement_id, max(last_used_date) AS last_used_date FROM ta GROUP BY employee_id, entitlement_id),
j AS (SELECT c.employee_id, c.entitlement_id, e.name AS employee_name, e.department, p.app_name, n.entitlement_name, c.last_used_date,
        coalesce(e.status = 'leaver', false) AS leaver,
        coalesce(c.last_used_date <= DATE '2026-03-05', false) AS dormant,
        coalesce(e.status = 'mover' AND p.owner_department <> e.department AND p.owner_department <> 'IT Ops', false) AS mover_creep
      FROM c JOIN employees e ON e.employee_id = c.employee_id JOIN entitlements n ON n.entitlement_id = c.entitlement_id
      JOIN applications p ON p.app_id = n.app_id)
SELECT * FROM j WHERE leaver OR dormant OR mover_creep

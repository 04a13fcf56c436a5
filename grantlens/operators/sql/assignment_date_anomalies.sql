-- Assignment rows granted or used after 2026-09-01, or used before the grant.
WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date, last_used_date IS NULL AS never_used FROM access_assignments), f AS (
  SELECT employee_id, entitlement_id, granted_date, last_used_date,
         coalesce(granted_date > DATE '2026-09-01', false) AS future_grant,
         coalesce(last_used_date > DATE '2026-09-01', false) AS future_use,
         coalesce(last_used_date < granted_date, false) AS use_before_grant FROM ta)
SELECT * FROM f WHERE future_grant OR future_use OR use_before_grant

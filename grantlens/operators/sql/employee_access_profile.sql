-- Access summary per employee holding at least one assignment row.
WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date, last_used_date IS NULL AS never_used FROM access_assignments),
s AS (SELECT a.employee_id, count(*) AS assignment_rows, count(DISTINCT a.entitlement_id) AS distinct_entitlements,
        count(DISTINCT n.app_id) AS distinct_applications,
        count(*) FILTER (WHERE a.last_used_date <= DATE '2026-03-05') AS dormant_rows,
        count(*) FILTER (WHERE a.never_used) AS never_used_rows, max(a.last_used_date) AS last_activity
      FROM ta a LEFT JOIN entitlements n ON a.entitlement_id = n.entitlement_id GROUP BY a.employee_id)
SELECT e.employee_id, e.status, e.department, CAST(s.assignment_rows AS BIGINT) AS assignment_rows,
       CAST(s.distinct_entitlements AS BIGINT) AS distinct_entitlements, CAST(s.distinct_applications AS BIGINT) AS distinct_applications,
       CAST(s.dormant_rows AS BIGINT) AS dormant_rows, CAST(s.never_used_rows AS BIGINT) AS never_used_rows, s.last_activity
FROM s JOIN employees e ON e.employee_id = s.employee_id

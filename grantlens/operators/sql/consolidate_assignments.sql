-- One row per (employee, entitlement): earliest grant, latest use, source row count.
WITH ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date, last_used_date IS NULL AS never_used FROM access_assignments)
SELECT employee_id, entitlement_id, min(granted_date) AS granted_date, max(last_used_date) AS last_used_date,
       CAST(count(*) AS BIGINT) AS source_rows
FROM ta GROUP BY employee_id, entitlement_id

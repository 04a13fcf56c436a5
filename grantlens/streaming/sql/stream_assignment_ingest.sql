-- Once every assignment row has streamed: the clean assignment table of the ingest rules.
WITH t AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments),
d AS (SELECT DISTINCT * FROM t WHERE employee_id IS NOT NULL AND entitlement_id IS NOT NULL AND granted_date IS NOT NULL),
k AS (SELECT employee_id, entitlement_id FROM d GROUP BY employee_id, entitlement_id HAVING count(*) = 1)
SELECT d.employee_id, d.entitlement_id, d.granted_date, d.last_used_date FROM d JOIN k USING (employee_id, entitlement_id)

-- What was held on each delivery day, from all rows delivered by then.
WITH days AS (SELECT DISTINCT delivered_on AS day FROM assignment_deliveries),
known AS (
  SELECT day, employee_id, entitlement_id, max(CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END) AS last_used
  FROM days JOIN assignment_deliveries ON delivered_on <= day GROUP BY day, employee_id, entitlement_id)
SELECT k.day AS delivered_on, count(*) AS held_pairs,
       count(*) FILTER (WHERE k.last_used <= k.day - 180) AS dormant_pairs,
       count(DISTINCT e.employee_id) AS leavers_with_access
FROM known k LEFT JOIN employees e ON e.employee_id = k.employee_id AND e.status = 'leaver' AND CASE WHEN regexp_full_match(substr(e.leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(e.leave_date, 1, 10), '%Y-%m-%d')::DATE END <= k.day
GROUP BY k.day ORDER BY k.day

-- Grants and last uses of all deliveries as dated events.
WITH events AS (
  SELECT employee_id, entitlement_id, delivered_on, 'granted' AS event, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS event_date FROM assignment_deliveries
  UNION ALL
  SELECT employee_id, entitlement_id, delivered_on, 'used', CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END FROM assignment_deliveries)
SELECT v.employee_id, e.status, v.event_date, v.event, v.entitlement_id, p.app_name, n.entitlement_name,
       min(v.delivered_on) AS first_delivered_on,
       coalesce(v.event = 'used' AND e.status = 'leaver' AND v.event_date > CASE WHEN regexp_full_match(substr(e.leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(e.leave_date, 1, 10), '%Y-%m-%d')::DATE END, false) AS after_leave
FROM events v JOIN employees e USING (employee_id) JOIN entitlements n USING (entitlement_id) JOIN applications p ON p.app_id = n.app_id
WHERE v.event_date IS NOT NULL
GROUP BY v.employee_id, e.status, e.leave_date, v.event_date, v.event, v.entitlement_id, p.app_name, n.entitlement_name

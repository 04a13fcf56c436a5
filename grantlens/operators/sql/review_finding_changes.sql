-- All findings of every delivery day, counted anew from the rows delivered by then, and compared with the day before.
WITH days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT delivered_on AS day FROM assignment_deliveries)),
known AS (
  SELECT day, employee_id, entitlement_id, max(CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END) AS last_used
  FROM days JOIN assignment_deliveries ON delivered_on <= day GROUP BY ALL),
held AS (
  SELECT k.*, e.status, e.department, p.app_id, p.owner_department FROM known k LEFT JOIN employees e USING (employee_id)
  LEFT JOIN entitlements n USING (entitlement_id) LEFT JOIN applications p ON p.app_id = n.app_id),
found AS (
  SELECT DISTINCT day, 'leaver' AS finding, employee_id AS a, 0 AS b FROM held WHERE status = 'leaver'
  UNION ALL SELECT day, 'dormant', employee_id, entitlement_id FROM known WHERE last_used <= day - 180
  UNION ALL SELECT DISTINCT day, 'mover_creep', employee_id, entitlement_id FROM held
    WHERE status = 'mover' AND owner_department <> department AND owner_department <> 'IT Ops'
  UNION ALL SELECT day, 'unused_application', app_id, 0 FROM days, applications
    WHERE (day, app_id) NOT IN (SELECT (day, app_id) FROM held WHERE status = 'active' AND app_id IS NOT NULL)),
counts AS (
  SELECT d.day, f.finding, count(*) AS open_findings,
         count(*) FILTER (WHERE (d.before, f.finding, f.a, f.b) NOT IN (SELECT (day, finding, a, b) FROM found) OR d.before IS NULL) AS opened
  FROM days d JOIN found f USING (day) GROUP BY ALL),
full_counts AS (
  SELECT d.day, k.finding, coalesce(c.open_findings, 0) AS open_findings, coalesce(c.opened, 0) AS opened
  FROM days d CROSS JOIN (SELECT unnest(['leaver', 'dormant', 'mover_creep', 'unused_application']) AS finding) k
  LEFT JOIN counts c ON c.day = d.day AND c.finding = k.finding)
SELECT day AS delivered_on, finding, open_findings, opened,
       coalesce(lag(open_findings) OVER (PARTITION BY finding ORDER BY day), 0) + opened - open_findings AS cleared
FROM full_counts ORDER BY day, finding

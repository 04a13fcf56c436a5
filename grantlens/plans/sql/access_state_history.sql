-- Periods in which a pair's earliest grant and latest use, as known by then, stayed the same.
WITH known AS (
  SELECT DISTINCT d.employee_id, d.entitlement_id, d.delivered_on AS day,
         (SELECT min(CASE WHEN regexp_full_match(substr(x.granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(x.granted_date, 1, 10), '%Y-%m-%d')::DATE END) FROM assignment_deliveries x WHERE x.employee_id = d.employee_id
             AND x.entitlement_id = d.entitlement_id AND x.delivered_on <= d.delivered_on) AS granted,
         (SELECT max(CASE WHEN regexp_full_match(substr(x.last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(x.last_used_date, 1, 10), '%Y-%m-%d')::DATE END) FROM assignment_deliveries x WHERE x.employee_id = d.employee_id
             AND x.entitlement_id = d.entitlement_id AND x.delivered_on <= d.delivered_on) AS used
  FROM assignment_deliveries d),
marked AS (
  SELECT *, row_number() OVER pair = 1 OR granted IS DISTINCT FROM lag(granted) OVER pair
            OR used IS DISTINCT FROM lag(used) OVER pair AS changed
  FROM known WINDOW pair AS (PARTITION BY employee_id, entitlement_id ORDER BY day))
SELECT employee_id, entitlement_id, day AS valid_from,
       lead(day) OVER (PARTITION BY employee_id, entitlement_id ORDER BY day) AS valid_to,
       granted AS granted_date, used AS last_used_date
FROM marked WHERE changed

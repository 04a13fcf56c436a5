-- Days on which a pair turned dormant: its latest known use was 180 days old, but not the day before.
WITH days AS (
  SELECT employee_id, entitlement_id, delivered_on AS day, max(CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END) AS used
  FROM assignment_deliveries WHERE delivered_on <= DATE '2026-09-01' GROUP BY ALL),
known AS (
  SELECT *, max(used) OVER (PARTITION BY employee_id, entitlement_id ORDER BY day) AS last_used,
         lead(day) OVER (PARTITION BY employee_id, entitlement_id ORDER BY day) AS next_day
  FROM days),
turns AS (
  SELECT *, greatest(day, last_used + 180) AS turns,
         lag(last_used) OVER (PARTITION BY employee_id, entitlement_id ORDER BY day) AS used_before
  FROM known)
SELECT employee_id, entitlement_id, turns::DATE AS dormant_on, last_used AS last_used_date
FROM turns
WHERE last_used IS NOT NULL AND turns <= DATE '2026-09-01' AND (next_day IS NULL OR turns < next_day)
  AND NOT (turns = day AND coalesce(used_before + 180 < day, false))

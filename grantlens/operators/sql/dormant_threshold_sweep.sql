-- Dormant rows and distinct holders at periods of 30, 60, 90, 180 and 365 days before 2026-09-01.
WITH ta AS (SELECT employee_id, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date FROM access_assignments),
p AS (SELECT d, CAST(DATE '2026-09-01' - d AS DATE) AS cutoff FROM (VALUES (30), (60), (90), (180), (365)) v(d))
SELECT CAST(p.d AS INTEGER) AS dormant_days, p.cutoff,
       CAST((SELECT count(*) FROM ta WHERE ta.last_used_date <= p.cutoff) AS BIGINT) AS dormant_assignments,
       CAST((SELECT count(DISTINCT employee_id) FROM ta WHERE ta.last_used_date <= p.cutoff) AS BIGINT) AS dormant_holders
FROM p ORDER BY dormant_days

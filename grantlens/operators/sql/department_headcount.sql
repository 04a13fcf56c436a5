-- Active employees per department.
WITH hc AS (SELECT department, CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees WHERE status = 'active' GROUP BY department)
SELECT department, total_employees FROM hc

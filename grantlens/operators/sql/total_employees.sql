-- All employee rows.
SELECT CAST(COUNT(*) AS BIGINT) AS total_employees FROM employees

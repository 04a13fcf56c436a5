-- Employees whose status is exactly 'active'.
SELECT CAST(COUNT(*) AS BIGINT) AS active_employees FROM employees WHERE status = 'active'

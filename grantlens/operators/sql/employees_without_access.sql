-- Active employees with no assignment row.
WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees)
SELECT employee_id, name, department, hire_date FROM te
WHERE status = 'active' AND employee_id NOT IN (SELECT employee_id FROM access_assignments)

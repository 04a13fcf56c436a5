-- Non-NULL date texts whose first ten characters are not a real yyyy-MM-dd date.
SELECT 'employees' AS table_name, 'hire_date' AS column_name, hire_date AS bad_value, CAST(count(*) AS BIGINT) AS row_count
FROM employees WHERE hire_date IS NOT NULL AND (CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END) IS NULL GROUP BY hire_date
UNION ALL SELECT 'employees', 'leave_date', leave_date, CAST(count(*) AS BIGINT)
FROM employees WHERE leave_date IS NOT NULL AND (CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END) IS NULL GROUP BY leave_date
UNION ALL SELECT 'applications', 'onboarded_date', onboarded_date, CAST(count(*) AS BIGINT)
FROM applications WHERE onboarded_date IS NOT NULL AND (CASE WHEN regexp_full_match(substr(onboarded_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(onboarded_date, 1, 10), '%Y-%m-%d')::DATE END) IS NULL GROUP BY onboarded_date
UNION ALL SELECT 'access_assignments', 'granted_date', granted_date, CAST(count(*) AS BIGINT)
FROM access_assignments WHERE granted_date IS NOT NULL AND (CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END) IS NULL GROUP BY granted_date
UNION ALL SELECT 'access_assignments', 'last_used_date', last_used_date, CAST(count(*) AS BIGINT)
FROM access_assignments WHERE last_used_date IS NOT NULL AND (CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END) IS NULL GROUP BY last_used_date

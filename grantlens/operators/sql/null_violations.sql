-- NULL (or, for dates, unparseable) values in the seventeen required columns.
WITH te AS (SELECT employee_id, name, department, job_title, status, CASE WHEN regexp_full_match(substr(hire_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(hire_date, 1, 10), '%Y-%m-%d')::DATE END AS hire_date, CASE WHEN regexp_full_match(substr(leave_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(leave_date, 1, 10), '%Y-%m-%d')::DATE END AS leave_date FROM employees), ta AS (SELECT employee_id, entitlement_id, CASE WHEN regexp_full_match(substr(granted_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(granted_date, 1, 10), '%Y-%m-%d')::DATE END AS granted_date, CASE WHEN regexp_full_match(substr(last_used_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(last_used_date, 1, 10), '%Y-%m-%d')::DATE END AS last_used_date, last_used_date IS NULL AS never_used FROM access_assignments),
tp AS (SELECT app_id, app_name, owner_department, CASE WHEN regexp_full_match(substr(onboarded_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(onboarded_date, 1, 10), '%Y-%m-%d')::DATE END AS onboarded_date, status FROM applications)
SELECT 'employees' AS table_name, c AS column_name, CAST(n AS BIGINT) AS null_rows FROM (
  SELECT 'employee_id' AS c, count(*) FILTER (WHERE employee_id IS NULL) AS n FROM te
  UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM te
  UNION ALL SELECT 'department', count(*) FILTER (WHERE department IS NULL) FROM te
  UNION ALL SELECT 'job_title', count(*) FILTER (WHERE job_title IS NULL) FROM te
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM te
  UNION ALL SELECT 'hire_date', count(*) FILTER (WHERE hire_date IS NULL) FROM te)
UNION ALL SELECT 'applications', c, CAST(n AS BIGINT) FROM (
  SELECT 'app_id' AS c, count(*) FILTER (WHERE app_id IS NULL) AS n FROM tp
  UNION ALL SELECT 'app_name', count(*) FILTER (WHERE app_name IS NULL) FROM tp
  UNION ALL SELECT 'owner_department', count(*) FILTER (WHERE owner_department IS NULL) FROM tp
  UNION ALL SELECT 'onboarded_date', count(*) FILTER (WHERE onboarded_date IS NULL) FROM tp
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM tp)
UNION ALL SELECT 'entitlements', c, CAST(n AS BIGINT) FROM (
  SELECT 'entitlement_id' AS c, count(*) FILTER (WHERE entitlement_id IS NULL) AS n FROM entitlements
  UNION ALL SELECT 'app_id', count(*) FILTER (WHERE app_id IS NULL) FROM entitlements
  UNION ALL SELECT 'entitlement_name', count(*) FILTER (WHERE entitlement_name IS NULL) FROM entitlements)
UNION ALL SELECT 'access_assignments', c, CAST(n AS BIGINT) FROM (
  SELECT 'employee_id' AS c, count(*) FILTER (WHERE employee_id IS NULL) AS n FROM ta
  UNION ALL SELECT 'entitlement_id', count(*) FILTER (WHERE entitlement_id IS NULL) FROM ta
  UNION ALL SELECT 'granted_date', count(*) FILTER (WHERE granted_date IS NULL) FROM ta)

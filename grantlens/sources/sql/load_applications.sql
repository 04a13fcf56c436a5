-- The raw applications with typed dates, every row kept.
SELECT CAST(app_id AS BIGINT) AS app_id, app_name, owner_department, CASE WHEN regexp_full_match(substr(onboarded_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(substr(onboarded_date, 1, 10), '%Y-%m-%d')::DATE END AS onboarded_date, status FROM applications

-- Entitlement rows per application, zero included.
SELECT p.app_id, p.app_name, p.owner_department, CAST(COUNT(n.entitlement_id) AS BIGINT) AS total_entitlements
FROM applications p LEFT JOIN entitlements n ON n.app_id = p.app_id
GROUP BY p.app_id, p.app_name, p.owner_department
ORDER BY total_entitlements DESC

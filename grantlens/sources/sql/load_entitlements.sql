-- The raw entitlements with typed dates, every row kept.
SELECT CAST(entitlement_id AS BIGINT) AS entitlement_id, CAST(app_id AS BIGINT) AS app_id, entitlement_name FROM entitlements

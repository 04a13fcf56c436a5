-- Entitlement names carried by more than one row, with their ids and application ids.
SELECT entitlement_name, CAST(count(*) AS BIGINT) AS id_count,
       list_sort(list(entitlement_id)) AS entitlement_ids,
       list_sort(list(DISTINCT app_id) FILTER (WHERE app_id IS NOT NULL)) AS app_ids
FROM entitlements WHERE entitlement_name IS NOT NULL GROUP BY entitlement_name HAVING count(*) > 1

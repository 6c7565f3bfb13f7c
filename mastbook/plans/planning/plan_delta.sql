WITH settings AS (
    SELECT 'c_lte_lncel' AS table_name, * FROM (
        SELECT obj_gid, conf_id, COLUMNS(* EXCLUDE (obj_gid, conf_id))::VARCHAR FROM c_lte_lncel
    ) UNPIVOT INCLUDE NULLS (value FOR parameter IN (COLUMNS(* EXCLUDE (obj_gid, conf_id))))
    UNION ALL
    SELECT 'c_lte_lncel_fdd' AS table_name, * FROM (
        SELECT obj_gid, conf_id, COLUMNS(* EXCLUDE (obj_gid, conf_id))::VARCHAR FROM c_lte_lncel_fdd
    ) UNPIVOT INCLUDE NULLS (value FOR parameter IN (COLUMNS(* EXCLUDE (obj_gid, conf_id))))
    UNION ALL
    SELECT 'c_rnc_wcel' AS table_name, * FROM (
        SELECT obj_gid, conf_id, COLUMNS(* EXCLUDE (obj_gid, conf_id))::VARCHAR FROM c_rnc_wcel
    ) UNPIVOT INCLUDE NULLS (value FOR parameter IN (COLUMNS(* EXCLUDE (obj_gid, conf_id))))
), actual AS (
    FROM settings WHERE conf_id = 1
)
SELECT table_name, obj_gid, planned.conf_id, parameter,
    planned.value AS planned_value,
    min(actual.value) AS actual_value,
    count(actual.conf_id) = 0 AS is_new
FROM settings planned LEFT JOIN actual USING (table_name, obj_gid, parameter)
WHERE planned.conf_id <> 1
GROUP BY table_name, obj_gid, planned.conf_id, parameter, planned.value
HAVING count(actual.conf_id) FILTER (actual.value IS NOT DISTINCT FROM planned.value) = 0

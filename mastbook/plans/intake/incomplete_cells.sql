WITH lte AS (SELECT DISTINCT obj_gid FROM c_lte_lncel WHERE conf_id = 1)
SELECT 'LTE' AS tech, obj_gid, 'carrier' AS missing FROM lte
WHERE NOT EXISTS (
    FROM c_lte_lncel_fdd part JOIN ctp_common_objects ON part.obj_gid = co_gid
    WHERE conf_id = 1 AND co_parent_gid = lte.obj_gid
)
UNION ALL
SELECT 'LTE', obj_gid, 'sib' FROM lte
WHERE NOT EXISTS (
    FROM c_lte_sib part JOIN ctp_common_objects ON part.obj_gid = co_gid
    WHERE conf_id = 1 AND co_parent_gid = lte.obj_gid
)
UNION ALL
SELECT DISTINCT '3G', obj_gid, 'station' FROM c_rnc_wcel cell
WHERE conf_id = 1 AND NOT EXISTS (
    FROM ctp_common_objects JOIN c_rnc_wbts station ON station.obj_gid = co_parent_gid
    WHERE station.conf_id = 1 AND co_gid = cell.obj_gid
)

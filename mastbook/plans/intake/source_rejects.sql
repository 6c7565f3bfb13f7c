-- uses: numbered_objects
WITH settings AS (
    SELECT 'c_lte_ipno' AS table_name, obj_gid, conf_id FROM c_lte_ipno
    UNION ALL SELECT 'c_srer_rmod_r', obj_gid, conf_id FROM c_srer_rmod_r
    UNION ALL SELECT 'c_srm_mnl_r', obj_gid, conf_id FROM c_srm_mnl_r
    UNION ALL SELECT 'c_srm_ch', obj_gid, conf_id FROM c_srm_ch
    UNION ALL SELECT 'c_lte_lncel_fdd', obj_gid, conf_id FROM c_lte_lncel_fdd
    UNION ALL SELECT 'c_rnc_wcel', obj_gid, conf_id FROM c_rnc_wcel
)
SELECT table_name, obj_gid, co_dn,
    CASE
        WHEN co_gid IS NULL THEN 'no_object'
        WHEN co_dn IS NULL THEN 'null_path'
        WHEN if(table_name = 'c_rnc_wcel', wbts, mrbts) IS NULL THEN 'no_station_number'
        WHEN table_name = 'c_srm_ch' AND lcell IS NULL THEN 'no_cell_number'
        WHEN table_name = 'c_lte_lncel_fdd' AND lncel IS NULL THEN 'no_cell_number'
    END AS reason
FROM settings LEFT JOIN numbered_objects ON obj_gid = co_gid
WHERE conf_id = 1 AND reason IS NOT NULL

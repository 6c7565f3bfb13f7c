WITH keyed(table_name, gid, conf_id, content) AS (
    SELECT 'ctp_common_objects', co_gid, NULL::INTEGER, to_json(t) FROM ctp_common_objects t
    UNION ALL SELECT 'c_lte_lncel', obj_gid, conf_id, to_json(t) FROM c_lte_lncel t
    UNION ALL SELECT 'c_lte_lncel_fdd', obj_gid, conf_id, to_json(t) FROM c_lte_lncel_fdd t
    UNION ALL SELECT 'c_lte_sib', obj_gid, conf_id, to_json(t) FROM c_lte_sib t
    UNION ALL SELECT 'c_srm_ch', obj_gid, conf_id, to_json(t) FROM c_srm_ch t
    UNION ALL SELECT 'c_srer_rmod_r', obj_gid, conf_id, to_json(t) FROM c_srer_rmod_r t
    UNION ALL SELECT 'c_srm_mnl_r', obj_gid, conf_id, to_json(t) FROM c_srm_mnl_r t
    UNION ALL SELECT 'c_lte_ipno', obj_gid, conf_id, to_json(t) FROM c_lte_ipno t
    UNION ALL SELECT 'c_rnc_wcel', obj_gid, conf_id, to_json(t) FROM c_rnc_wcel t
    UNION ALL SELECT 'c_rnc_wbts', obj_gid, conf_id, to_json(t) FROM c_rnc_wbts t
)
SELECT table_name, gid, conf_id,
    count(*) AS row_count,
    count(DISTINCT content) AS distinct_rows,
    if(distinct_rows = 1, 'repeat', 'conflict') AS kind
FROM keyed
GROUP BY table_name, gid, conf_id
HAVING row_count > 1

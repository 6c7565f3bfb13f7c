-- uses: code_labels
WITH codes(column_name, code, obj_gid, conf_id) AS (
    SELECT 'mnl_r_5r64499srt', mnl_r_5r64499srt, obj_gid, conf_id FROM c_srm_mnl_r
    UNION ALL SELECT 'ch_direction', ch_direction, obj_gid, conf_id FROM c_srm_ch
    UNION ALL
    SELECT 'lncel_fdd_dl_mimo_mode', lncel_fdd_dl_mimo_mode, obj_gid, conf_id FROM c_lte_lncel_fdd
    UNION ALL SELECT 'lncel_as_26', lncel_as_26, obj_gid, conf_id FROM c_lte_lncel
    UNION ALL SELECT 'sib_cll_barred', sib_cll_barred, obj_gid, conf_id FROM c_lte_sib
    UNION ALL SELECT 'sib_ppcr_55', sib_ppcr_55, obj_gid, conf_id FROM c_lte_sib
    UNION ALL SELECT 'wcel_acs_31', wcel_acs_31, obj_gid, conf_id FROM c_rnc_wcel
    UNION ALL SELECT 'wcel_cell_barred', wcel_cell_barred, obj_gid, conf_id FROM c_rnc_wcel
    UNION ALL SELECT 'wcel_cell_reserved', wcel_cell_reserved, obj_gid, conf_id FROM c_rnc_wcel
)
SELECT column_name, code, label, count(*) AS row_count, count(DISTINCT obj_gid) AS objects
FROM codes LEFT JOIN code_labels USING (column_name, code)
WHERE conf_id = 1
GROUP BY ALL

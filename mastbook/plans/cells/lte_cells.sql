-- uses: numbered_objects, code_labels, layer_plan
SELECT o.mrbts || '-' || o.lncel AS CELLID,
    try_cast(o.lncel AS BIGINT) AS ID,
    Layer,
    o.mrbts AS MRBTS,
    substring(lncel_cell_name, 2, 8) AS Site,
    lncel_cell_name AS CellName,
    lncel_eutra_cel_id AS eutraCelId,
    lncel_fdd_earfcn_dl || '/' || regexp_replace((lncel_fdd_dl_ch_bw * 0.1)::VARCHAR, '\.0$', '')
        AS FreqBW,
    lncel_phy_cell_id::BIGINT AS phyCellId,
    lncel_p_max::BIGINT AS pMax,
    mimo.label AS dlMimoMode,
    admin.label AS administrativeState,
    barred.label AS cellBarred,
    reserved.label AS primPlmnCellres
FROM c_lte_lncel_fdd carrier
JOIN numbered_objects o ON carrier.obj_gid = o.co_gid
JOIN c_lte_lncel cell ON cell.obj_gid = o.co_parent_gid
LEFT JOIN (
    SELECT co_parent_gid, sib_cll_barred, sib_ppcr_55
    FROM c_lte_sib JOIN ctp_common_objects ON obj_gid = co_gid
    WHERE conf_id = 1
) sib ON sib.co_parent_gid = cell.obj_gid
LEFT JOIN layer_plan ON layer_no = ceil(try_cast(o.lncel AS BIGINT) / 10)
LEFT JOIN code_labels mimo
    ON mimo.column_name = 'lncel_fdd_dl_mimo_mode' AND mimo.code = lncel_fdd_dl_mimo_mode
LEFT JOIN code_labels admin ON admin.column_name = 'lncel_as_26' AND admin.code = lncel_as_26
LEFT JOIN code_labels barred
    ON barred.column_name = 'sib_cll_barred' AND barred.code = sib_cll_barred
LEFT JOIN code_labels reserved
    ON reserved.column_name = 'sib_ppcr_55' AND reserved.code = sib_ppcr_55
WHERE carrier.conf_id = 1 AND cell.conf_id = 1 AND o.mrbts IS NOT NULL AND o.lncel IS NOT NULL

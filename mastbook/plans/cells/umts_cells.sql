-- uses: numbered_objects, code_labels
SELECT wbts AS co_dn,
    substring(co_name, 2, 8) AS Site,
    co_name,
    wcel_c_id,
    wcel_uarfcn::BIGINT AS wcel_uarfcn,
    wcel_pri_scr_code::BIGINT AS wcel_pri_scr_code,
    admin.label AS wcel_acs_31,
    barred.label AS wcel_cell_barred,
    reserved.label AS wcel_cell_reserved,
    wbts_btsip_address
FROM c_rnc_wcel cell
JOIN numbered_objects ON cell.obj_gid = co_gid
JOIN c_rnc_wbts station ON station.obj_gid = co_parent_gid
LEFT JOIN code_labels admin ON admin.column_name = 'wcel_acs_31' AND admin.code = cell.wcel_acs_31
LEFT JOIN code_labels barred
    ON barred.column_name = 'wcel_cell_barred' AND barred.code = cell.wcel_cell_barred
LEFT JOIN code_labels reserved
    ON reserved.column_name = 'wcel_cell_reserved' AND reserved.code = cell.wcel_cell_reserved
WHERE cell.conf_id = 1 AND station.conf_id = 1 AND wbts IS NOT NULL

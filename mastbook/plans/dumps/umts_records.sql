-- The valid records of all 3G dumps.
-- uses: checked_lines
SELECT file_id, file_name, is_primary, is_newest, dump_date, line_no,
    f[2] AS co_dn, f[3] AS Site, f[4] AS co_name,
    try_cast(replace(f[5], '.0', '') AS BIGINT) AS wcel_c_id,
    try_cast(replace(f[6], '.0', '') AS BIGINT) AS wcel_uarfcn,
    try_cast(replace(f[7], '.0', '') AS BIGINT) AS wcel_pri_scr_code,
    f[8] AS wcel_acs_31, f[9] AS wcel_cell_barred, f[10] AS wcel_cell_reserved,
    f[11] AS wbts_btsip_address
FROM checked_lines
WHERE tech = '3G' AND reason IS NULL

-- The rows with a site of both cell tables in one layout: live, newest, chosen and by dump date.
-- uses: lte_wide, umts_cells, lte_records, umts_records, dump_reload_chosen
WITH lte AS (
    SELECT 'live' AS source, * FROM lte_wide
    UNION ALL BY NAME SELECT 'newest' AS source, * FROM lte_records WHERE is_newest
    UNION ALL BY NAME SELECT 'chosen' AS source, * FROM dump_reload_chosen WHERE tech = 'LTE'
    UNION ALL BY NAME SELECT dump_date::VARCHAR AS source, * FROM lte_records WHERE is_primary
), umts AS (
    SELECT 'live' AS source, * FROM umts_cells
    UNION ALL BY NAME SELECT 'newest' AS source, * FROM umts_records WHERE is_newest
    UNION ALL BY NAME SELECT 'chosen' AS source, * FROM dump_reload_chosen WHERE tech = '3G'
    UNION ALL BY NAME SELECT dump_date::VARCHAR AS source, * FROM umts_records WHERE is_primary
)
SELECT source, 'LTE' AS tech, MRBTS AS station, Site, CellName AS sector_name,
    eutraCelId::VARCHAR AS cell_id, FreqBW AS freq_bw, phyCellId::VARCHAR AS pci_psc,
    administrativeState, cellBarred, primPlmnCellres, IP
FROM lte WHERE Site IS NOT NULL
UNION ALL
SELECT source, '3G', co_dn, Site, co_name,
    wcel_c_id::VARCHAR, wcel_uarfcn::VARCHAR, wcel_pri_scr_code::VARCHAR,
    wcel_acs_31, wcel_cell_barred, wcel_cell_reserved, wbts_btsip_address
FROM umts WHERE Site IS NOT NULL

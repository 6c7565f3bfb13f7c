-- uses: lte_wide, umts_cells
SELECT 'LTE' AS tech, MRBTS AS station, Site, CellName AS sector_name,
    eutraCelId::VARCHAR AS cell_id, FreqBW AS freq_bw, phyCellId::VARCHAR AS pci_psc,
    administrativeState, cellBarred, primPlmnCellres
FROM lte_wide WHERE Site IS NOT NULL
UNION ALL
SELECT '3G', co_dn, Site, co_name,
    wcel_c_id::VARCHAR, wcel_uarfcn::VARCHAR, wcel_pri_scr_code::VARCHAR,
    wcel_acs_31, wcel_cell_barred, wcel_cell_reserved
FROM umts_cells WHERE Site IS NOT NULL

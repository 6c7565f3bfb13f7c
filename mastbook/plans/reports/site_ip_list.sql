-- uses: lte_wide, umts_cells
SELECT Site, 'LTE' AS tech, IP FROM lte_wide WHERE Site IS NOT NULL
UNION
SELECT Site, '3G', wbts_btsip_address FROM umts_cells WHERE Site IS NOT NULL

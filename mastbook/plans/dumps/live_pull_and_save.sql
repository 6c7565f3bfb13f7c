-- uses: lte_wide, umts_cells
SELECT 'LTE' AS tech, '2018-05-07_LTE_CFG_QUERRY.csv' AS dump_name, * REPLACE (
    nullif(Site, '') AS Site, nullif(CellName, '') AS CellName, nullif(IP, '') AS IP
)
FROM lte_wide
UNION ALL BY NAME
SELECT '3G' AS tech, '2018-05-07_3G_CFG_QUERRY.csv' AS dump_name, * REPLACE (
    nullif(Site, '') AS Site,
    nullif(co_name, '') AS co_name,
    nullif(wbts_btsip_address, '') AS wbts_btsip_address
)
FROM umts_cells

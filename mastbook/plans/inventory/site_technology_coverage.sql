-- uses: lte_wide, umts_cells
SELECT Site,
    count(DISTINCT CELLID) AS lte_cell_count,
    count(DISTINCT MRBTS) AS lte_stations,
    count(DISTINCT co_dn || ':' || co_name) AS umts_cell_count,
    count(DISTINCT co_dn) AS umts_stations,
    CASE WHEN umts_stations = 0 THEN 'LTE only' WHEN lte_stations = 0 THEN '3G only' ELSE 'both' END
        AS coverage
FROM (FROM lte_wide UNION ALL BY NAME FROM umts_cells)
WHERE Site IS NOT NULL
GROUP BY Site

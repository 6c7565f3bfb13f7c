-- uses: station_rf_sharing, lte_cells, umts_cells
SELECT MRBTS, Rfsharing,
    count(DISTINCT Site) AS sites,
    count(DISTINCT co_dn || ':' || co_name) AS umts_cell_count,
    count(DISTINCT co_dn || ':' || co_name) FILTER (wcel_acs_31 = 'Unlocked')
        AS unlocked_umts_cells,
    CASE
        WHEN sites = 0 THEN 'no_site'
        WHEN umts_cell_count = 0 THEN 'no_3g'
        WHEN unlocked_umts_cells = 0 THEN '3g_off'
        ELSE 'ok'
    END AS finding
FROM station_rf_sharing
LEFT JOIN (SELECT DISTINCT MRBTS, Site FROM lte_cells) USING (MRBTS)
LEFT JOIN umts_cells USING (Site)
WHERE Rfsharing LIKE 'UTRAN%'
GROUP BY MRBTS, Rfsharing

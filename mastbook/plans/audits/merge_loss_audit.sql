-- uses: lte_wide
SELECT CELLID, MRBTS, count(*) AS lost_rows,
    CELLID NOT IN (SELECT CELLID FROM cell_txrx) AS no_txrx,
    MRBTS NOT IN (SELECT MRBTS FROM station_radio_modules) AS no_modules,
    MRBTS NOT IN (SELECT MRBTS FROM station_rf_sharing) AS no_sharing,
    MRBTS NOT IN (SELECT MRBTS FROM station_ips) AS no_ip
FROM lte_cells
WHERE CELLID NOT IN (SELECT CELLID FROM lte_wide)
GROUP BY CELLID, MRBTS

-- uses: lte_wide
WITH merged AS (FROM lte_cells WHERE CELLID IN (SELECT CELLID FROM lte_wide))
SELECT MRBTS,
    count(DISTINCT CELLID) AS cells,
    (SELECT count(*) FROM merged WHERE MRBTS = wide.MRBTS) AS cell_rows,
    (SELECT count(*) FROM station_rf_sharing WHERE MRBTS = wide.MRBTS) AS sharing_rows,
    (SELECT count(*) FROM station_ips WHERE MRBTS = wide.MRBTS) AS ip_rows,
    count(*) AS wide_rows
FROM lte_wide wide
GROUP BY MRBTS
HAVING wide_rows > cells

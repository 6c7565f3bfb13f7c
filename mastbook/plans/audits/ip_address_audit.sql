-- uses: station_ips, umts_cells
SELECT IP,
    count(DISTINCT MRBTS) AS lte_stations,
    count(DISTINCT co_dn) AS umts_stations,
    IP <> '0.0.0.0' AND len(string_split(IP, '.')) = 4
        AND list_has_all([n::VARCHAR FOR n IN range(256)], string_split(IP, '.')) AS usable_ipv4,
    lte_stations > 1 OR umts_stations > 1 AS shared
FROM (FROM station_ips UNION ALL BY NAME SELECT co_dn, wbts_btsip_address AS IP FROM umts_cells)
WHERE IP IS NOT NULL
GROUP BY IP
HAVING shared OR NOT usable_ipv4

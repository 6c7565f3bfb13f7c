-- uses: site_cell_list
SELECT Site, tech, channel, pci_psc, count(*) AS cells,
    string_agg(sector, ', ' ORDER BY sector) AS sectors
FROM (
    SELECT DISTINCT Site, tech, split_part(freq_bw, '/', 1) AS channel, pci_psc,
        station || ':' || sector_name AS sector
    FROM site_cell_list
    WHERE freq_bw IS NOT NULL AND pci_psc IS NOT NULL
)
GROUP BY ALL
HAVING cells > 1

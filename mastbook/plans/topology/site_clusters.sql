-- uses: lte_cells, umts_cells
WITH RECURSIVE links AS (
    SELECT 'LTE ' || MRBTS AS station, Site FROM lte_cells WHERE Site IS NOT NULL
    UNION
    SELECT '3G ' || co_dn, Site FROM umts_cells WHERE Site IS NOT NULL
), reach AS (
    SELECT DISTINCT Site AS origin, Site FROM links
    UNION
    SELECT origin, there.Site
    FROM reach JOIN links here USING (Site) JOIN links there USING (station)
    WHERE there.Site > origin
), clusters AS (
    SELECT Site, min(origin) AS cluster_site FROM reach GROUP BY Site
)
SELECT DISTINCT Site, cluster_site,
    count(DISTINCT Site) OVER (PARTITION BY cluster_site) AS cluster_sites,
    count(DISTINCT station) OVER (PARTITION BY cluster_site) AS cluster_stations
FROM clusters JOIN links USING (Site)

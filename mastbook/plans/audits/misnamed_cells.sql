-- uses: lte_cells
WITH main_sites AS (
    SELECT MRBTS, Site AS main_site
    FROM lte_cells
    WHERE Site IS NOT NULL
    GROUP BY MRBTS, Site
    QUALIFY row_number() OVER (PARTITION BY MRBTS ORDER BY count(DISTINCT CELLID) DESC, Site) = 1
)
SELECT DISTINCT CELLID, CellName, MRBTS, Site, main_site,
    CASE
        WHEN Site IS NULL THEN 'unnamed'
        WHEN EXISTS (FROM main_sites WHERE main_site = cell.Site AND MRBTS <> cell.MRBTS)
            THEN 'other_site'
        ELSE 'unknown_site'
    END AS kind
FROM lte_cells cell LEFT JOIN main_sites USING (MRBTS)
WHERE Site IS NULL OR Site <> main_site

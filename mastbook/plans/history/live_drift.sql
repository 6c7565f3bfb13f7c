-- uses: cells_by_origin
WITH listed AS (
    SELECT *, to_json(
        [cell_id, freq_bw, pci_psc, administrativeState, cellBarred, primPlmnCellres]
    )::VARCHAR AS settings
    FROM cells_by_origin
    WHERE source IN ('live', 'newest') AND Site <> ''
), sides AS (
    SELECT tech, station, Site, sector_name,
        list_sort(list(DISTINCT settings) FILTER (source = 'live')) AS live,
        list_sort(list(DISTINCT settings) FILTER (source = 'newest')) AS dumped
    FROM listed
    GROUP BY ALL
)
SELECT tech, station, Site, sector_name,
    CASE WHEN dumped IS NULL THEN 'new' WHEN live IS NULL THEN 'gone' ELSE 'changed' END AS status
FROM sides
WHERE live IS DISTINCT FROM dumped

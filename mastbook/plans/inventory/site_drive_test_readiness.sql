-- uses: site_cell_list
WITH cells AS (
    SELECT Site,
        count(*) FILTER (administrativeState IN ('locked', 'shutting down', 'Locked')) > 0
            AS is_locked,
        count(*) FILTER (cellBarred IN ('barred', 'Barred')) > 0 AS is_barred,
        count(*) FILTER (primPlmnCellres = 'Reserved') > 0 AS is_reserved,
        bool_or(administrativeState || cellBarred || primPlmnCellres IS NULL) AS has_null
    FROM site_cell_list
    GROUP BY Site, tech, station, sector_name
)
SELECT Site,
    count(*) AS cells,
    count(*) FILTER (is_locked) AS locked_cells,
    count(*) FILTER (is_barred) AS barred_cells,
    count(*) FILTER (is_reserved) AS reserved_cells,
    count(*) FILTER (NOT (is_locked OR is_barred OR is_reserved) AND has_null) AS unknown_cells,
    count(*) FILTER (NOT (is_locked OR is_barred OR is_reserved OR has_null)) AS on_air_cells,
    on_air_cells = count(*) AS ready
FROM cells
GROUP BY Site

-- The numbered lines of the three reports, by origin.
-- uses: cells_by_origin, site_hardware_summary, observed_hardware
WITH hardware AS (
    SELECT 'live' AS source, * FROM site_hardware_summary
    UNION ALL
    SELECT * FROM observed_hardware
), cells AS (
    FROM cells_by_origin WHERE source IN ('live', 'newest', 'chosen')
), report_rows AS (
    SELECT DISTINCT source, Site, 'ips' AS report, if(tech = 'LTE', 0, 1) AS block, [IP] AS fields
    FROM cells
    UNION ALL
    SELECT source, Site, 'hardware', layer_no,
        [Layer, Site, ID::VARCHAR, RMOD, Rfsharing, TXRX, dlMimoMode, pMax, FreqBW]
    FROM hardware
    UNION ALL
    SELECT source, Site, 'cells', if(tech = 'LTE', 0, 1), [
        station, Site, sector_name, cell_id, freq_bw, pci_psc,
        administrativeState, cellBarred, primPlmnCellres
    ]
    FROM cells
), rendered AS (
    SELECT *, array_to_string([
        CASE
            WHEN regexp_matches(field, '[\t"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
            ELSE coalesce(field, '')
        END
        FOR field IN fields
    ], chr(9)) AS line
    FROM report_rows
)
SELECT source, Site, report,
    row_number() OVER (PARTITION BY source, Site, report ORDER BY block, line) AS line_no,
    line
FROM rendered

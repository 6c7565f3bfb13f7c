-- uses: station_records
WITH stations AS (
    SELECT DISTINCT tech, dump_date, Site, station FROM station_records WHERE station IS NOT NULL
)
SELECT dump_date, Site, lte.station AS MRBTS, umts.station AS WBTS
FROM stations lte JOIN stations umts USING (dump_date, Site)
WHERE lte.tech = 'LTE' AND umts.tech = '3G'

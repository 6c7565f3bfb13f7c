-- uses: dump_catalog, station_records
WITH sized AS (
    SELECT tech, dump_date, file_id, count(line_no) AS records
    FROM dump_catalog LEFT JOIN station_records USING (tech, dump_date)
    WHERE is_primary
    GROUP BY ALL
), compared AS (
    SELECT *,
        (SELECT max(records) FROM sized WHERE tech = dump.tech AND dump_date < dump.dump_date)
            AS largest_earlier
    FROM sized dump
)
SELECT tech, dump_date, records, largest_earlier,
    records = 0 OR coalesce(records < largest_earlier / 2, false) AS too_short,
    EXISTS (
        FROM dump_lines
        WHERE file_id = dump.file_id AND line_no = 0 AND line = CASE dump.tech
            WHEN 'LTE' THEN ',CELLID,ID,Layer,MRBTS,Site,CellName,eutraCelId,FreqBW,phyCellId,pMax,dlMimoMode,administrativeState,cellBarred,primPlmnCellres,TXRX,RMOD,Rfsharing,IP'
            ELSE ',co_dn,Site,co_name,wcel_c_id,wcel_uarfcn,wcel_pri_scr_code,wcel_acs_31,wcel_cell_barred,wcel_cell_reserved,wbts_btsip_address'
        END
    ) AS header_ok,
    EXISTS (FROM sized WHERE tech <> dump.tech AND dump_date = dump.dump_date AND records > 0)
        AS has_twin
FROM compared dump

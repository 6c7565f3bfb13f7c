-- uses: dump_catalog, station_records, dump_line_rejects
SELECT tech, dump_date, file_id,
    count(line_no) AS records,
    (SELECT count(*) FROM dump_line_rejects WHERE file_id = dump.file_id) AS rejected,
    count(DISTINCT station) AS stations,
    count(DISTINCT Site) AS sites
FROM dump_catalog dump LEFT JOIN station_records USING (tech, dump_date)
WHERE is_primary
GROUP BY tech, dump_date, file_id

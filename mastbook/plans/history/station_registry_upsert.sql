-- uses: station_records
SELECT tech, station,
    min(dump_date) OVER all_dumps AS first_seen,
    dump_date AS last_seen,
    count(DISTINCT dump_date) OVER all_dumps AS dumps,
    count(*) OVER (PARTITION BY tech, station, dump_date) AS records,
    Site, IP
FROM station_records
WHERE station IS NOT NULL
WINDOW all_dumps AS (PARTITION BY tech, station)
QUALIFY row_number() OVER (PARTITION BY tech, station ORDER BY dump_date DESC, line_no) = 1

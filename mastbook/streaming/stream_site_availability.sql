-- uses: lte_records
SELECT time_bucket(INTERVAL 28 DAY, dump_date, DATE '2018-01-01') AS period_start,
    Site,
    count(*) AS records,
    count(*) FILTER (administrativeState IN ('locked', 'shutting down') OR cellBarred = 'barred')
        AS off_air_records,
    off_air_records / records AS off_air_share
FROM lte_records
WHERE is_primary AND Site IS NOT NULL
GROUP BY period_start, Site

-- uses: station_records
SELECT Site, tech, IP,
    min(dump_date) AS first_seen, max(dump_date) AS last_seen, count(DISTINCT dump_date) AS dumps
FROM station_records
WHERE Site IS NOT NULL AND IP IS NOT NULL
GROUP BY ALL

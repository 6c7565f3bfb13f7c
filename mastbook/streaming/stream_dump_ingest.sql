-- uses: checked_lines
SELECT file_id, tech, dump_date,
    count(*) - count(reason) AS records,
    count(reason) AS rejected,
    count(DISTINCT f[if(tech = 'LTE', 6, 3)]) FILTER (reason IS NULL) AS sites
FROM checked_lines
GROUP BY file_id, tech, dump_date

WITH named AS (
    SELECT file_id, file_name,
        CASE
            WHEN contains(file_name, 'LTE_CFG_QUERRY') THEN 'LTE'
            WHEN contains(file_name, '3G_CFG_QUERRY') THEN '3G'
        END AS tech,
        regexp_extract(file_name, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([^0-9]|$)', 1) AS date_text,
        CASE WHEN date_text NOT LIKE '0000%' THEN try_cast(date_text AS DATE) END AS dump_date
    FROM dump_files
)
SELECT file_id, file_name, tech, dump_date,
    dump_date IS NOT NULL AND file_id = min(file_id) OVER (PARTITION BY tech, dump_date)
        AS is_primary,
    is_primary AND dump_date = max(dump_date) OVER (PARTITION BY tech)
        AND dump_date > DATE '2018-01-01' AS is_newest,
    (SELECT count(DISTINCT line_no) FROM dump_lines WHERE file_id = named.file_id AND line_no > 0)
        AS line_count
FROM named
WHERE tech IS NOT NULL

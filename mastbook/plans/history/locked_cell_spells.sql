-- uses: cell_states
WITH steps AS (
    SELECT *,
        lead(dump_date) OVER by_date AS next_date,
        count(*) FILTER (administrativeState IS DISTINCT FROM 'locked') OVER by_date AS breaks
    FROM cell_states
    WINDOW by_date AS (PARTITION BY CELLID ORDER BY dump_date)
)
SELECT CELLID,
    min(dump_date) AS first_date,
    max(dump_date) AS last_date,
    count(*) AS dumps,
    (last_date - first_date)::INTEGER AS days,
    last(next_date ORDER BY dump_date) AS ended_on,
    first(Site ORDER BY dump_date) AS Site
FROM steps
WHERE administrativeState = 'locked'
GROUP BY CELLID, breaks

-- uses: lte_records
SELECT dump_date, Layer,
    count(DISTINCT CELLID) AS cells,
    count(DISTINCT Site) AS sites,
    count(DISTINCT CELLID) FILTER (dump_date = first_date) AS new_cells,
    cells - lag(cells) OVER (PARTITION BY Layer ORDER BY dump_date) AS cell_change
FROM (
    SELECT *, min(dump_date) OVER (PARTITION BY CELLID, Layer) AS first_date
    FROM lte_records
    WHERE is_primary AND CELLID IS NOT NULL AND Layer IS NOT NULL
)
GROUP BY dump_date, Layer

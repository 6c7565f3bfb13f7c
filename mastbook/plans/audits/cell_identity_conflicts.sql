-- uses: lte_cells
SELECT eutraCelId,
    count(DISTINCT CELLID) AS cells,
    count(DISTINCT MRBTS) AS stations,
    count(DISTINCT CELLID) FILTER (administrativeState = 'unlocked') AS unlocked_cells,
    min(CELLID) AS first_cell,
    max(CELLID) AS last_cell
FROM lte_cells
WHERE eutraCelId IS NOT NULL
GROUP BY eutraCelId
HAVING cells > 1

-- uses: lte_cells
SELECT Site,
    count(DISTINCT CELLID) FILTER (Layer = 'L2100') AS l2100,
    count(DISTINCT CELLID) FILTER (Layer = 'L1900') AS l1900,
    count(DISTINCT CELLID) FILTER (Layer = 'L700') AS l700,
    count(DISTINCT CELLID) FILTER (Layer = 'L2100-3') AS l2100_3,
    count(DISTINCT CELLID) FILTER (Layer = 'NA1') AS na1,
    count(DISTINCT CELLID) FILTER (Layer = 'NA2') AS na2,
    count(DISTINCT CELLID) FILTER (Layer = 'L600') AS l600,
    count(DISTINCT CELLID) FILTER (Layer = 'NA3') AS na3,
    count(DISTINCT CELLID) FILTER (Layer = 'NA4') AS na4,
    count(DISTINCT CELLID) FILTER (Layer = 'NA5') AS na5,
    count(DISTINCT CELLID) FILTER (Layer = 'L2100-2') AS l2100_2,
    count(DISTINCT CELLID) FILTER (Layer IS NULL) AS no_layer,
    count(DISTINCT CELLID) AS total
FROM lte_cells
WHERE Site IS NOT NULL
GROUP BY Site

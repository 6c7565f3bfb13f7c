-- uses: lte_cells
WITH cells AS (
    SELECT CELLID, substring(Site, 1, 2) AS market, Layer, FreqBW, pMax::VARCHAR AS pMax,
        dlMimoMode, count(DISTINCT CELLID) OVER (PARTITION BY market, Layer) AS peer_cells
    FROM lte_cells
    WHERE Site IS NOT NULL AND Layer IS NOT NULL
)
SELECT DISTINCT CELLID, market, Layer, parameter, value,
    count(DISTINCT CELLID) OVER (PARTITION BY market, Layer, parameter, value) AS value_cells,
    peer_cells
FROM cells UNPIVOT (value FOR parameter IN (FreqBW, pMax, dlMimoMode))
QUALIFY value_cells * 20 < peer_cells

-- uses: lte_cells
WITH cells AS (
    SELECT *, string_split(FreqBW, '/')[1] AS channel FROM lte_cells
), winners AS (
    SELECT channel, Layer AS suggested_layer, count(DISTINCT CELLID) AS votes
    FROM cells
    WHERE Layer IS NOT NULL
    GROUP BY channel, Layer
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY votes DESC, Layer) = 1
)
SELECT DISTINCT CELLID, FreqBW, ID, suggested_layer, coalesce(votes, 0) AS supporting_cells
FROM cells LEFT JOIN winners USING (channel)
WHERE Layer IS NULL

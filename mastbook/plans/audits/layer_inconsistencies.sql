-- uses: lte_wide
WITH held AS (
    SELECT Site, Layer, CELLID, parameter, coalesce(value, 'nan') AS value
    FROM (SELECT * REPLACE (pMax::VARCHAR AS pMax) FROM lte_wide)
    UNPIVOT INCLUDE NULLS (value FOR parameter IN (TXRX, dlMimoMode, pMax, FreqBW))
    WHERE Site IS NOT NULL AND Layer IS NOT NULL
), commonest AS (
    SELECT Site, Layer, parameter, value AS common_value
    FROM held
    GROUP BY Site, Layer, parameter, value
    QUALIFY row_number() OVER (
        PARTITION BY Site, Layer, parameter ORDER BY count(DISTINCT CELLID) DESC, value
    ) = 1
)
SELECT Site, Layer, parameter,
    count(DISTINCT value) AS value_count,
    count(DISTINCT CELLID) AS cells,
    common_value,
    count(DISTINCT CELLID) FILTER (value <> common_value) AS deviating_cells
FROM held JOIN commonest USING (Site, Layer, parameter)
GROUP BY Site, Layer, parameter, common_value
HAVING value_count > 1

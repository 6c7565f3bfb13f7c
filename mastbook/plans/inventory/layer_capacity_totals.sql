-- uses: lte_cells
SELECT
    CASE
        WHEN market IS NULL THEN if(Layer IS NULL, 'network', 'layer')
        ELSE if(Layer IS NULL, 'market', 'market_layer')
    END AS level,
    market, Layer,
    count(*) AS carriers,
    count(DISTINCT Site) AS sites,
    sum(coalesce(string_split(FreqBW, '/')[2], '0')::DECIMAL(20, 1))::DECIMAL(20, 1) AS total_mhz
FROM (
    SELECT DISTINCT CELLID, Site, substring(Site, 1, 2) AS market, Layer, FreqBW
    FROM lte_cells
    WHERE Site IS NOT NULL AND Layer IS NOT NULL
)
GROUP BY CUBE (market, Layer)
HAVING carriers > 0

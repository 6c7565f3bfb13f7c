-- uses: lte_wide, layer_plan
WITH builds AS (
    SELECT MRBTS, RMOD, coalesce(string_agg(Layer, '+' ORDER BY layer_no), '') AS layers
    FROM (SELECT DISTINCT MRBTS, RMOD, Layer FROM lte_wide) LEFT JOIN layer_plan USING (Layer)
    GROUP BY MRBTS, RMOD
)
SELECT layers, RMOD,
    count(*) AS stations,
    rank() OVER (ORDER BY count(*) DESC) AS build_rank,
    min(MRBTS) AS example_station
FROM builds
GROUP BY layers, RMOD

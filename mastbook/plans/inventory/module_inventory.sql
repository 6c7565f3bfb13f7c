-- uses: radio_modules
SELECT product,
    sum(held)::BIGINT AS modules,
    count(*) AS stations,
    modules / (SELECT count(*) FROM radio_modules) AS module_share,
    first(MRBTS ORDER BY held DESC, MRBTS) AS top_station,
    max(held) AS top_station_modules
FROM (SELECT product, MRBTS, count(*) AS held FROM radio_modules GROUP BY ALL)
GROUP BY product

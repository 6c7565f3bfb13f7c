-- uses: radio_modules
SELECT MRBTS, string_agg(modules || 'x' || product, ' ' ORDER BY product) AS RMOD
FROM (SELECT MRBTS, product, count(*) AS modules FROM radio_modules GROUP BY ALL)
GROUP BY MRBTS

-- uses: cells_by_origin
SELECT * EXCLUDE (IP)
FROM cells_by_origin
WHERE source IN ('live', 'newest', '2018-02-05') AND Site IN ('KV41207C', 'ZZ00000X', 'QQ99999Q')

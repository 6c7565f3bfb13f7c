-- Grows each station's frequent sets by one product at a time.
-- uses: radio_modules
WITH RECURSIVE held AS (
    SELECT DISTINCT MRBTS, product FROM radio_modules WHERE product <> 'X'
), threshold AS (
    SELECT greatest(3, (count(DISTINCT MRBTS) + 99) // 100) AS needed FROM held
), kits AS (
    SELECT MRBTS, [product] AS members FROM held
    QUALIFY count(*) OVER (PARTITION BY product) >= (FROM threshold)
    UNION ALL
    SELECT MRBTS, list_append(members, product) FROM kits JOIN held USING (MRBTS)
    WHERE product > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product) >= (FROM threshold)
)
SELECT array_to_string(members, ' + ') AS products,
    len(members)::INTEGER AS product_count,
    count(*) AS stations
FROM kits
GROUP BY members

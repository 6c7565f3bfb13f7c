-- uses: lte_records
WITH stocks AS (
    SELECT MRBTS, dump_date, arg_min(RMOD, line_no) AS RMOD,
        lag(dump_date) OVER (PARTITION BY MRBTS ORDER BY dump_date) AS previous_date
    FROM lte_records
    WHERE is_primary AND MRBTS IS NOT NULL AND RMOD IS NOT NULL
    GROUP BY MRBTS, dump_date
), pieces AS (
    SELECT MRBTS, dump_date,
        unnest(string_split(regexp_replace(RMOD, ' ([0-9]+x)', chr(10) || '\1', 'g'), chr(10)))
            AS piece
    FROM stocks
), entries AS (
    SELECT MRBTS, dump_date AS counted_on,
        split_part(piece, 'x', 1) AS modules,
        substring(piece, strpos(piece, 'x') + 1) AS product
    FROM pieces
    WHERE regexp_full_match(piece, '(?s)[0-9]{1,9}x.+')
)
SELECT MRBTS, dump_date, product, previous_date,
    sum(if(counted_on = previous_date, modules::BIGINT, 0))::BIGINT AS old_count,
    sum(if(counted_on = dump_date, modules::BIGINT, 0))::BIGINT AS new_count
FROM stocks JOIN entries USING (MRBTS)
WHERE previous_date IS NOT NULL
GROUP BY MRBTS, dump_date, product, previous_date
HAVING old_count <> new_count

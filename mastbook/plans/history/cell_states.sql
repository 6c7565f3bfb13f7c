-- Each cell's first record in each primary LTE dump.
-- uses: lte_records
FROM lte_records
WHERE is_primary AND CELLID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CELLID, dump_date ORDER BY line_no) = 1

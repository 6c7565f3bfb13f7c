-- uses: cell_history
SELECT CELLID,
    (SELECT max(valid_from) FROM cell_history WHERE CELLID = seen.CELLID AND valid_from <= dump_date)
        AS valid_from,
    dump_date AS confirmed_on,
    FreqBW, phyCellId, pMax, dlMimoMode, TXRX
FROM cell_states seen
WHERE dump_date <= DATE '2018-02-10'
QUALIFY dump_date = max(dump_date) OVER (PARTITION BY CELLID)

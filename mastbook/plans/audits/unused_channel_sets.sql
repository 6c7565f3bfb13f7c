-- uses: lte_cells, cell_txrx
SELECT CELLID, MRBTS, TXRX,
    CASE
        WHEN EXISTS (
            FROM lte_cells cell
            WHERE cell.MRBTS = channels.MRBTS
                AND ltrim(split_part(cell.CELLID, '-', 2), '0')
                    = ltrim(split_part(channels.CELLID, '-', 2), '0')
        ) THEN 'leading_zero'
        WHEN MRBTS IN (SELECT MRBTS FROM lte_cells) THEN 'no_such_cell'
        ELSE 'no_such_station'
    END AS cause
FROM (SELECT *, split_part(CELLID, '-', 1) AS MRBTS FROM cell_txrx) channels
WHERE CELLID NOT IN (SELECT CELLID FROM lte_cells)

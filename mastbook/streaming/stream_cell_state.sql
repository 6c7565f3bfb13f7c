-- uses: cell_states
SELECT CELLID, dump_date, Site, CellName, FreqBW, phyCellId, pMax, dlMimoMode,
    administrativeState, cellBarred, primPlmnCellres, TXRX, IP
FROM cell_states
QUALIFY dump_date = max(dump_date) OVER (PARTITION BY CELLID)

-- uses: lte_cells, cell_txrx, station_radio_modules, station_rf_sharing, station_ips
SELECT lte_cells.*, TXRX, RMOD, Rfsharing, IP
FROM lte_cells
JOIN cell_txrx USING (CELLID)
JOIN station_radio_modules USING (MRBTS)
JOIN station_rf_sharing USING (MRBTS)
JOIN station_ips USING (MRBTS)

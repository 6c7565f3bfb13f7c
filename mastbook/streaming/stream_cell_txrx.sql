-- uses: antenna_layouts
SELECT CELLID, tx_channels, rx_channels, TXRX FROM antenna_layouts

-- uses: antenna_layouts
SELECT CELLID, TXRX FROM antenna_layouts

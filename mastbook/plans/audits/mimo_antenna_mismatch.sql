-- uses: lte_cells, antenna_layouts
SELECT DISTINCT CELLID, dlMimoMode, TXRX,
    CASE
        WHEN dlMimoMode = 'SingleTX' THEN 1
        WHEN dlMimoMode IN ('TXDiv', 'Dynamic Open Loop MIMO', 'Closed Loop Mimo') THEN 2
        ELSE 4
    END AS needed_tx,
    tx_channels,
    if(tx_channels < needed_tx, 'too_few', 'unused') AS finding
FROM lte_cells JOIN antenna_layouts USING (CELLID)
WHERE dlMimoMode IS NOT NULL AND tx_channels <> needed_tx

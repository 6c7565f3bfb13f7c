-- Each cell's channel counts and their text.
-- uses: numbered_objects
SELECT mrbts || '-' || lcell AS CELLID,
    count(*) FILTER (ch_direction = 1) AS tx_channels,
    count(*) FILTER (ch_direction = 2) AS rx_channels,
    concat(nullif(tx_channels, 0) || 'TX', nullif(rx_channels, 0) || 'RX') AS TXRX
FROM c_srm_ch JOIN numbered_objects ON obj_gid = co_gid
WHERE conf_id = 1 AND ch_direction IN (1, 2) AND mrbts IS NOT NULL AND lcell IS NOT NULL
GROUP BY 1

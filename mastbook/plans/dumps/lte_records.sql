-- The valid records of all LTE dumps.
-- uses: checked_lines
SELECT file_id, file_name, is_primary, is_newest, dump_date, line_no,
    f[2] AS CELLID,
    try_cast(replace(f[3], '.0', '') AS BIGINT) AS ID,
    f[4] AS Layer, f[5] AS MRBTS, f[6] AS Site, f[7] AS CellName,
    try_cast(replace(f[8], '.0', '') AS BIGINT) AS eutraCelId,
    f[9] AS FreqBW,
    try_cast(replace(f[10], '.0', '') AS BIGINT) AS phyCellId,
    try_cast(replace(f[11], '.0', '') AS BIGINT) AS pMax,
    f[12] AS dlMimoMode, f[13] AS administrativeState, f[14] AS cellBarred,
    f[15] AS primPlmnCellres, f[16] AS TXRX, f[17] AS RMOD, f[18] AS Rfsharing, f[19] AS IP
FROM checked_lines
WHERE tech = 'LTE' AND reason IS NULL

-- uses: cell_states
WITH compared AS (
    SELECT *, struct_pack(FreqBW, phyCellId, pMax, dlMimoMode, TXRX) AS settings,
        lag(settings) OVER (PARTITION BY CELLID ORDER BY dump_date) AS previous
    FROM cell_states
), numbered AS (
    SELECT *,
        count(*) FILTER (settings IS DISTINCT FROM previous)
            OVER (PARTITION BY CELLID ORDER BY dump_date) AS version
    FROM compared
)
SELECT CELLID, version::INTEGER AS version,
    min(dump_date) AS valid_from,
    lead(min(dump_date)) OVER (PARTITION BY CELLID ORDER BY version) AS valid_to,
    max(dump_date) AS last_seen,
    FreqBW, phyCellId, pMax, dlMimoMode, TXRX
FROM numbered
GROUP BY CELLID, version, FreqBW, phyCellId, pMax, dlMimoMode, TXRX

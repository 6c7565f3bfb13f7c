-- uses: dump_catalog, cell_states
WITH latest AS (
    SELECT dump_date, row_number() OVER (ORDER BY dump_date DESC) AS age
    FROM dump_catalog
    WHERE is_primary AND tech = 'LTE'
    QUALIFY age <= 2 AND count(*) OVER () >= 2
), settings AS (
    SELECT age, CELLID, parameter, value
    FROM (
        SELECT * REPLACE (
            eutraCelId::VARCHAR AS eutraCelId, phyCellId::VARCHAR AS phyCellId,
            pMax::VARCHAR AS pMax
        )
        FROM cell_states JOIN latest USING (dump_date)
    ) UNPIVOT INCLUDE NULLS (value FOR parameter IN (
        CellName, eutraCelId, FreqBW, phyCellId, pMax, dlMimoMode,
        administrativeState, cellBarred, primPlmnCellres, TXRX
    ))
), earlier AS (
    FROM settings WHERE age = 2
), later AS (
    FROM settings WHERE age = 1
)
SELECT CELLID, parameter, 'changed' AS change, earlier.value AS old_value, later.value AS new_value
FROM earlier JOIN later USING (CELLID, parameter)
WHERE earlier.value IS DISTINCT FROM later.value
UNION
SELECT CELLID, '*', 'added', NULL, NULL FROM later ANTI JOIN earlier USING (CELLID)
UNION
SELECT CELLID, '*', 'removed', NULL, NULL FROM earlier ANTI JOIN later USING (CELLID)

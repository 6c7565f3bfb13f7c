-- uses: lte_wide, layer_plan
WITH summaries AS (
    SELECT Site, Layer, count(*) AS wide_rows,
        array_to_string(list_sort(list(DISTINCT coalesce(RMOD, 'nan'))), ', ') AS RMOD,
        array_to_string(list_sort(list(DISTINCT coalesce(Rfsharing, 'nan'))), ', ') AS Rfsharing,
        array_to_string(list_sort(list(DISTINCT coalesce(TXRX, 'nan'))), ', ') AS TXRX,
        array_to_string(list_sort(list(DISTINCT coalesce(dlMimoMode, 'nan'))), ', ') AS dlMimoMode,
        array_to_string(list_sort(list(DISTINCT coalesce(pMax::VARCHAR, 'nan'))), ', ') AS pMax,
        array_to_string(list_sort(list(DISTINCT coalesce(FreqBW, 'nan'))), ', ') AS FreqBW
    FROM lte_wide
    GROUP BY Site, Layer
), slots AS (
    SELECT Site, unnest(range(1, 12))::INTEGER AS layer_no
    FROM (SELECT DISTINCT Site FROM lte_wide WHERE Site IS NOT NULL)
)
SELECT Site, Layer, layer_no, coalesce(wide_rows, 0) AS ID,
    RMOD, Rfsharing, TXRX, dlMimoMode, pMax, FreqBW
FROM slots JOIN layer_plan USING (layer_no) LEFT JOIN summaries USING (Site, Layer)

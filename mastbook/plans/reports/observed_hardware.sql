-- The hardware check of the newest and of the chosen LTE dump.
-- uses: lte_dump_newest, dump_reload_chosen
SELECT source, Site, Layer,
    (row_number() OVER (PARTITION BY source, Site ORDER BY Layer))::INTEGER AS layer_no,
    count(ID) AS ID,
    array_to_string(list_sort(list(DISTINCT coalesce(RMOD, 'nan'))), ', ') AS RMOD,
    array_to_string(list_sort(list(DISTINCT coalesce(Rfsharing, 'nan'))), ', ') AS Rfsharing,
    array_to_string(list_sort(list(DISTINCT coalesce(TXRX, 'nan'))), ', ') AS TXRX,
    array_to_string(list_sort(list(DISTINCT coalesce(dlMimoMode, 'nan'))), ', ') AS dlMimoMode,
    array_to_string(list_sort(list(DISTINCT coalesce(pMax::VARCHAR, 'nan'))), ', ') AS pMax,
    array_to_string(list_sort(list(DISTINCT coalesce(FreqBW, 'nan'))), ', ') AS FreqBW
FROM (
    SELECT 'newest' AS source, * FROM lte_dump_newest
    UNION ALL BY NAME
    SELECT 'chosen' AS source, * FROM dump_reload_chosen
)
WHERE Site IS NOT NULL AND Layer IS NOT NULL
GROUP BY source, Site, Layer

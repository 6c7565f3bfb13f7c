-- uses: lte_records, umts_records
SELECT 'LTE' AS tech, * EXCLUDE (file_id, is_primary, is_newest, dump_date)
FROM lte_records WHERE file_name = '2017-12-18_LTE_CFG_QUERRY.csv'
UNION ALL BY NAME
SELECT '3G' AS tech, * EXCLUDE (file_id, is_primary, is_newest, dump_date)
FROM umts_records WHERE file_name = '2018-03-05_3G_CFG_QUERRY.csv'

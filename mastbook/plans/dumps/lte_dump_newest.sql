-- uses: lte_records
SELECT * EXCLUDE (file_id, file_name, is_primary, is_newest) FROM lte_records WHERE is_newest

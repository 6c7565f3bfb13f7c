-- uses: umts_records
SELECT * EXCLUDE (file_id, file_name, is_primary, is_newest) FROM umts_records WHERE is_newest

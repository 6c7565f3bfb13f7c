-- The station, site and address in each valid record of a primary dump.
-- uses: lte_records, umts_records
SELECT 'LTE' AS tech, dump_date, line_no, MRBTS AS station, Site, IP
FROM lte_records WHERE is_primary
UNION ALL
SELECT '3G', dump_date, line_no, co_dn, Site, wbts_btsip_address
FROM umts_records WHERE is_primary

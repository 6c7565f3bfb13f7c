-- uses: object_lineages
SELECT co_gid,
    coalesce(status, 'cycle') AS status,
    lineage[1] AS top_gid,
    (len(lineage) - 1)::INTEGER AS depth
FROM (SELECT DISTINCT co_gid FROM ctp_common_objects) LEFT JOIN object_lineages USING (co_gid)

-- uses: object_lineages
WITH above AS (
    SELECT co_gid AS descendant, unnest(lineage) AS ancestor,
        len(lineage) - generate_subscripts(lineage, 1) AS steps
    FROM object_lineages
)
SELECT ancestor AS co_gid,
    count(*) FILTER (steps = 1) AS children,
    count(*) AS descendants,
    max(steps)::INTEGER AS height,
    count(*) FILTER (descendant IN (SELECT obj_gid FROM c_lte_lncel WHERE conf_id = 1))
        AS lte_cell_count,
    count(*) FILTER (descendant IN (SELECT obj_gid FROM c_rnc_wcel WHERE conf_id = 1))
        AS umts_cell_count
FROM above
WHERE steps > 0
GROUP BY ancestor

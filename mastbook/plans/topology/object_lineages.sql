-- Each object that is on or below no circle, with the ids from its top down to itself.
WITH RECURSIVE nodes AS (
    SELECT co_gid, min(co_parent_gid) AS parent FROM ctp_common_objects GROUP BY co_gid
), descent AS (
    SELECT co_gid, if(parent IS NULL, 'rooted', 'orphaned') AS status, [co_gid] AS lineage
    FROM nodes
    WHERE parent IS NULL OR parent NOT IN (SELECT co_gid FROM nodes)
    UNION ALL
    SELECT nodes.co_gid, status, list_append(lineage, nodes.co_gid)
    FROM descent JOIN nodes ON nodes.parent = descent.co_gid
)
FROM descent

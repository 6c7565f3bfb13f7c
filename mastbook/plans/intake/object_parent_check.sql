SELECT child.co_gid, child.co_parent_gid, child.co_dn,
    CASE
        WHEN child.co_gid = child.co_parent_gid THEN 'own_parent'
        WHEN count(parent.co_gid) = 0 THEN 'unknown_parent'
        WHEN child.co_dn IS NULL OR count(parent.co_dn) = 0 THEN 'null_path'
        WHEN NOT bool_or(starts_with(child.co_dn, parent.co_dn || '/')) THEN 'path_mismatch'
    END AS problem
FROM ctp_common_objects child
LEFT JOIN ctp_common_objects parent ON parent.co_gid = child.co_parent_gid
WHERE child.co_parent_gid IS NOT NULL
GROUP BY child.co_gid, child.co_parent_gid, child.co_dn
HAVING problem IS NOT NULL

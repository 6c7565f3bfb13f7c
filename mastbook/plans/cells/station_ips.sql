-- uses: numbered_objects
SELECT mrbts AS MRBTS, ipno_mpia_8 AS IP
FROM c_lte_ipno JOIN numbered_objects ON obj_gid = co_gid
WHERE conf_id = 1 AND mrbts IS NOT NULL

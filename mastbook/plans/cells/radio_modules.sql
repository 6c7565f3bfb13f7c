-- One row per radio module.
-- uses: numbered_objects
SELECT mrbts AS MRBTS, coalesce(rmod_r_product_name, 'X') AS product
FROM c_srer_rmod_r JOIN numbered_objects ON obj_gid = co_gid
WHERE conf_id = 1 AND mrbts IS NOT NULL

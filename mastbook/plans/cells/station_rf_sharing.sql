-- uses: numbered_objects, code_labels
SELECT mrbts AS MRBTS, label AS Rfsharing
FROM c_srm_mnl_r
JOIN numbered_objects ON obj_gid = co_gid
LEFT JOIN code_labels ON column_name = 'mnl_r_5r64499srt' AND code = mnl_r_5r64499srt
WHERE conf_id = 1 AND mrbts IS NOT NULL

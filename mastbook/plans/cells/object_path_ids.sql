-- uses: numbered_objects
SELECT co_gid, co_parent_gid, mrbts, wbts, lncel, lcell,
    len(string_split(co_dn, '/'))::INTEGER AS segments,
    string_split(co_dn, '/')[2] AS top_segment,
    string_split(string_split(co_dn, '/')[-1], '-')[1] AS object_class
FROM numbered_objects

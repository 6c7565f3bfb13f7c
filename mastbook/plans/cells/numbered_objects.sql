-- The dictionary with the numbers in each path.
SELECT *,
    nullif(regexp_extract(co_dn, 'MRBTS-([0-9]+)', 1), '') AS mrbts,
    nullif(regexp_extract(co_dn, 'WBTS-([0-9]+)', 1), '') AS wbts,
    nullif(regexp_extract(co_dn, 'LNCEL-([0-9]+)', 1), '') AS lncel,
    nullif(regexp_extract(co_dn, 'LCELL-([0-9]+)', 1), '') AS lcell
FROM ctp_common_objects

WITH greatest_rows AS (
    SELECT obj_gid, conf_id,
        struct_pack(
            lncel_cell_name, lncel_eutra_cel_id, lncel_phy_cell_id, lncel_p_max, lncel_as_26
        ) AS settings
    FROM c_lte_lncel
    QUALIFY row_number() OVER (
        PARTITION BY obj_gid, conf_id
        ORDER BY lncel_cell_name DESC NULLS LAST, lncel_eutra_cel_id DESC NULLS LAST,
            lncel_phy_cell_id DESC NULLS LAST, lncel_p_max DESC NULLS LAST,
            lncel_as_26 DESC NULLS LAST
    ) = 1
)
SELECT obj_gid, unnest(coalesce(planned.settings, actual.settings)),
    CASE
        WHEN actual.conf_id IS NULL THEN 'inserted'
        WHEN planned.conf_id IS NULL OR planned.settings IS NOT DISTINCT FROM actual.settings
            THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM (FROM greatest_rows WHERE conf_id = 1) actual
FULL JOIN (FROM greatest_rows WHERE conf_id = 2) planned USING (obj_gid)

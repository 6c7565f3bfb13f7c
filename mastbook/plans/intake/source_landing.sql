WITH profiles AS (
    SELECT 'ctp_common_objects' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM ctp_common_objects
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_lte_lncel' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_lte_lncel WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_lte_lncel_fdd' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_lte_lncel_fdd WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_lte_sib' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_lte_sib WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_srm_ch' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_srm_ch WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_srer_rmod_r' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_srer_rmod_r WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_srm_mnl_r' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_srm_mnl_r WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_lte_ipno' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_lte_ipno WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_rnc_wcel' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_rnc_wcel WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'c_rnc_wbts' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
        FROM c_rnc_wbts WHERE conf_id = 1
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    counts[1] AS landed_rows, counts[1] - counts[2] AS null_values, counts[3] AS distinct_values
FROM profiles

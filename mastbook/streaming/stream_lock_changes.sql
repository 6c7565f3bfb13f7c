-- uses: umts_records
WITH states AS (
    SELECT co_dn, co_name, dump_date, arg_min(wcel_acs_31, line_no) AS new_state
    FROM umts_records
    WHERE is_primary AND co_dn IS NOT NULL AND co_name IS NOT NULL AND wcel_acs_31 IS NOT NULL
    GROUP BY ALL
)
SELECT co_dn, co_name, dump_date,
    lag(dump_date) OVER by_date AS previous_date,
    lag(new_state) OVER by_date AS old_state,
    new_state
FROM states
WINDOW by_date AS (PARTITION BY co_dn, co_name ORDER BY dump_date)
QUALIFY old_state <> new_state

-- Each line below a dump's header once, with its fields and the reason to reject it.
-- uses: dump_catalog
WITH split AS (
    SELECT *,
        [
            nullif(
                CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END,
                ''
            )
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
        ] AS f
    FROM (SELECT DISTINCT * FROM dump_lines WHERE line_no > 0)
    JOIN dump_catalog USING (file_id)
)
SELECT *,
    CASE
        WHEN line = '' THEN 'blank'
        WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
        WHEN len(f) <> if(tech = 'LTE', 19, 11) THEN 'field_count'
        WHEN len([
            number FOR number IN list_select(f, if(tech = 'LTE', [3, 8, 10, 11], [5, 6, 7]))
            IF NOT regexp_full_match(number, '-?[0-9]{1,18}(\.0)?')
        ]) > 0 THEN 'number'
    END AS reason
FROM split

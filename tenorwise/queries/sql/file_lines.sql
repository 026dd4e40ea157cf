-- The data lines of the listed files, with their dates and numbers.
WITH lines AS (
    SELECT file_name, string_split_regex(csv_text, '\r?\n') AS all_lines FROM quote_files
), numbered AS (
    SELECT file_name, unnest(all_lines) AS line, generate_subscripts(all_lines, 1)::INT AS line_no
    FROM lines
)
SELECT curve_id, tenor, file_name, line_no, line,
       trim(split_part(line, ',', 1), ' ') AS date_text,
       trim(split_part(line, ',', 2), ' ') AS value_text,
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS obs_date,
       CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?')
                 AND isfinite(try_cast(value_text AS DOUBLE))
            THEN value_text::DOUBLE END AS yield_pct
FROM numbered JOIN series_manifest USING (file_name) JOIN tenors USING (tenor)
WHERE line_no > 1 AND trim(line, ' ') <> ''

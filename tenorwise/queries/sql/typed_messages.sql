-- Every feed message once, with the number that it holds.
SELECT DISTINCT *,
       CASE WHEN regexp_full_match(trim(value_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                 AND isfinite(try_cast(value_text AS DOUBLE))
            THEN trim(value_text, ' ')::DOUBLE END AS yield_pct,
       CASE WHEN yield_pct IS NOT NULL THEN 'quoted'
            WHEN coalesce(trim(value_text, ' '), '') IN ('', '.', 'NA', 'NaN') THEN 'missing'
            ELSE 'junk' END AS status
FROM yield_quotes

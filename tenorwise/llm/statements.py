"""Brute-force DuckDB reference SQL for the corpus queries, using views named after the tables."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE doc_id IS NULL AND width > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
), hit_words AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows b USING (phrase)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words GROUP BY doc_id
), places AS (
    SELECT doc_id, unnest(words) AS term, generate_subscripts(words, 1) AS place
    FROM split WHERE doc_id IS NOT NULL
), terms AS (
    SELECT phrase, width, unnest(string_split(phrase, ' ')) AS term, unnest(range(width)) AS step
    FROM (SELECT DISTINCT phrase, width FROM windows WHERE doc_id IS NULL)
), rarest AS (
    FROM terms LEFT JOIN (SELECT term, count(*) AS n FROM places GROUP BY term) USING (term)
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY n NULLS FIRST, step) = 1
), sought AS (
    SELECT doc_id, phrase, t.width, place - r.step AS start, t.term, t.step,
           unnest([-1, 0, 1]) AS drift
    FROM rarest r JOIN places USING (term) JOIN terms t USING (phrase)
), drifts AS (
    SELECT doc_id, phrase, width, start, step, min(abs(drift)) AS distance
    FROM (SELECT *, start + step + drift AS place FROM sought) NATURAL JOIN places GROUP BY ALL
), near AS (
    SELECT doc_id FROM drifts GROUP BY doc_id, phrase, width, start
    HAVING count(*) = width AND sum(distance) > 0
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       (SELECT count(*) FROM near WHERE near.doc_id = split.doc_id) AS n_near_matches
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

BOILERPLATE_FREE_TEXTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
), judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare,
           count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS pages
    FROM lines LEFT JOIN (SELECT source, count(*) AS total FROM documents GROUP BY 1) USING (source)
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest, count(*) AS n_kept
    FROM judged
    WHERE source IS NULL OR bare = '' OR pages < 3 OR pages / total <= 0.01
    GROUP BY doc_id
)
SELECT doc_id, source, if(d.text IS NULL, NULL, coalesce(rest, '')) AS text,
       coalesce(len(string_split(d.text, chr(10))), 0) AS n_lines,
       n_lines - coalesce(n_kept, 0) AS n_dropped
FROM documents d LEFT JOIN kept USING (doc_id)
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM split
), starts AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM words
), judged AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM starts
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM judged WHERE NOT removed GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

TOP_COLLOCATIONS_SQL = r"""
WITH stretches AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), runs AS (
    SELECT lang, unnest(flatten([[words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]
                                 FOR n IN [1, 2, 3, 4]])) AS run
    FROM stretches
), counts AS MATERIALIZED (
    SELECT lang, run, count(*) AS f FROM runs GROUP BY ALL
), candidates AS (
    SELECT lang, run, f AS a FROM counts WHERE f >= 30 AND len(run) > 1
), cuts AS (
    SELECT c.lang, c.run, a, head.f AS l, rest.f AS r,
           (2000000 * a::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(run))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.run = c.run[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.run = c.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, k) = 1
), inside AS (
    SELECT lang, a AS longer,
           unnest(flatten([[run[i:i + n - 1] FOR i IN range(1, len(run) - n + 2)]
                           FOR n IN range(2, len(run))])) AS held
    FROM candidates
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM stretches GROUP BY lang
), kept AS (
    SELECT *, array_to_string(run, ' ') AS phrase
    FROM cuts ANTI JOIN inside ON inside.lang = cuts.lang AND held = run AND 100 * longer >= 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score,
       (SELECT count(*) FROM candidates c WHERE c.lang = kept.lang AND c.run[2:] = kept.run)
           AS left_extensions,
       (SELECT count(*) FROM candidates c WHERE c.lang = kept.lang AND c.run[:-2] = kept.run)
           AS right_extensions
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

"""DuckDB reference queries for the results that can be expressed in SQL. Written for clarity, not scale."""

QUALITY_VERDICTS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT row_id, place, word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading AS triple
    FROM places WINDOW reading AS (PARTITION BY row_id ORDER BY place)
), covered AS (
    SELECT row_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY row_id, triple) > 1)
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM split LEFT JOIN (SELECT row_id, count(DISTINCT place) AS repeats FROM covered GROUP BY row_id) USING (row_id)
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed) AS failures FROM measured WHERE host IS NOT NULL GROUP BY host
), rates AS (
    SELECT host, avg(failures / n) OVER () AS mean, avg(1 / n) OVER () AS sampling,
           var_pop(failures / n) OVER () - mean * (1 - mean) * sampling AS spread,
           CASE WHEN spread > 1e-12 THEN mean * (1 - mean) * (1 - sampling) / spread - 1 ELSE 200 END AS fitted,
           greatest(least(fitted, 200), 2) AS weight,
           (failures + weight * mean) / (n + weight) AS host_rate
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND NOT coalesce(host_rate > 0.5, false) AS kept,
       host, host_rate, coalesce(host_rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)
"""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           CASE WHEN len(words) = 0 THEN 0 ELSE greatest(len(words) - 4, 1) END AS starts
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           list_distinct(list_transform(range(starts), lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM split
), members AS (
    SELECT row_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_id AS here, b.row_id AS there
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach(row_id, reached) AS (
    SELECT row_id, doc_id FROM sets
    UNION
    SELECT there, reached FROM reach JOIN links ON row_id = here
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_id, min(reached) AS component_id FROM reach GROUP BY row_id) USING (row_id)
"""

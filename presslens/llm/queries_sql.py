"""DuckDB reference SQL for the parts of the queries that SQL can express. Written for clarity, not scale."""

_WORDS_SQL = r"""
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents"""

QUALITY_COUNTS_SQL = rf"""
    WITH texts AS ({_WORDS_SQL}),
    lines AS (
        SELECT doc_id, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS l
        FROM texts),
    places AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word, 1) OVER next || ' ' || lead(word, 2) OVER next AS words
        FROM places WINDOW next AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (FROM windows QUALIFY count(words) OVER (PARTITION BY doc_id, words) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(l) - len(list_distinct(l)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)"""

PASSAGE_REMOVALS_SQL = rf"""
    WITH texts AS ({_WORDS_SQL}),
    places AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS words
        FROM places),
    judged AS (
        SELECT doc_id, place, word, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY words) AS repeats
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

# Rule matching only, so the verdict is complete only for pages without redirects or canonical links.
URL_RULE_VERDICTS_SQL = r"""
    WITH rules(action, site, prefix) AS (VALUES
        ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, host, path, site || prefix AS rule, coalesce(action, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

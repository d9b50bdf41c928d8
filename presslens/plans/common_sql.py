"""Shared SQL helpers and common table expressions (CTEs) for the plans' DuckDB reference queries.

They favour simplicity over scalability and use an independent stemmer implementation.
The cleaning patterns and label lists are shared with the library, so they need separate tests
with hard-coded expected values.
"""

from presslens.functions.cleaning import CLEANING_RULES, COLLAPSE_BLANKS
from presslens.functions.labels import ARTICLE_LABELS, CLAIM_LABELS, LabelScheme

TEXT_COLUMNS = "content, title, authors, meta_keywords, meta_description"
SPACE_CHARACTERS = r"\t-\r\x1c-\x1f\x85\pZ"


def statement(*parts: str) -> str:
    """Build a WITH statement from CTEs followed by the main query."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def quoted(*values: str) -> str:
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{SPACE_CHARACTERS}]+')"


def lowercase_sql(text: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's ``lower`` mishandles dotted capital I and final sigma."""
    ignorable = r"\p{Mn}\p{Cf}\p{Lm}\p{Sk}''’‘＇.:"
    final_sigma = rf"([\p{{Lu}}\p{{Ll}}][{ignorable}]*)Σ([{ignorable}]*([^\p{{Lu}}\p{{Ll}}{ignorable}]|$))"
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '{final_sigma}', '\1ς\2', 'g'))"


def cleaned(text: str) -> str:
    text = lowercase_sql(text)
    for rule in (*CLEANING_RULES, COLLAPSE_BLANKS):
        text = f"regexp_replace({text}, {quoted(*rule)}, 'g')"
    return f"trim({text}, ' ')"


def snippet(text: str) -> str:
    return f"replace(substr({text}, 1, 80), chr(10), ' ') || '...'"


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def readability_sql(source: str) -> str:
    """Build a subquery that adds the LIX readability score of ``content`` to each row of ``source``."""
    return f"""(
        SELECT *, (n_words + 1) / (n_stops + 1) + 100 * n_long / (n_words + 1) AS lix,
               ln(1 + lix) AS log_lix
        FROM (SELECT *, len({words("content")}) AS n_words,
                     len(list_filter({words("content")}, lambda w: length(w) >= 7)) AS n_long,
                     len(string_split(content, '. ')) - 1 AS n_stops
              FROM {source}))"""


def term_counts_sql(
    source: str, text: str = "lower(content)", keep: str = "true"
) -> str:
    """Build a subquery of unigram and bigram counts (id, term, n) from the tokens that satisfy ``keep``."""
    return rf"""(
        SELECT id, term, count(*) AS n
        FROM (SELECT id, unnest([token, pair]) AS term
              FROM (SELECT id, token,
                           token || ' ' || lead(token) OVER (PARTITION BY id ORDER BY i) AS pair
                    FROM (SELECT id, unnest(found) AS token, generate_subscripts(found, 1) AS i
                          FROM (SELECT id, regexp_extract_all({text}, '[\pL\pN_]+') AS found
                                FROM {source}))
                    WHERE {keep}))
        WHERE term IS NOT NULL GROUP BY ALL)"""


def _labelled_cte(table: str, label_col: str, scheme: LabelScheme) -> str:
    return f"""labelled_{table} AS (
        SELECT *, ({label_col} NOT IN ({quoted(*scheme.real)}))::INT AS isfake,
               {label_col} IN ({quoted(*scheme.real, *scheme.fake)}) AS listed
        FROM {table}
        WHERE {label_col} IS NOT NULL AND NOT list_contains([{quoted(*scheme.unknown)}], {label_col}))"""


LABELLED_ARTICLES = _labelled_cte("articles", "type", ARTICLE_LABELS)
LABELLED_CLAIMS = _labelled_cte("claims", "label", CLAIM_LABELS)

OUTCOME_COUNTS = """
    count(isfake) AS n,
    count(*) FILTER (isfake = 1 AND prediction = 1) AS tp,
    count(*) FILTER (isfake = 0 AND prediction = 1) AS fp,
    count(*) FILTER (isfake = 1 AND prediction = 0) AS fn,
    count(*) FILTER (isfake = 0 AND prediction = 0) AS tn"""
ACCURACY = ratio("tp + tn", "n")
F1 = ratio("2 * tp", "2 * tp + fp + fn")

_SHORT_SYLLABLE_PATTERN = "'([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$'"

# The published Porter2 stemming algorithm, with one CTE per step. r1 and r2 are the zero-based
# start offsets of the regions R1 and R2.
_STEMS = rf"""
    marked AS (
        SELECT token, regexp_replace(regexp_replace(token, '^''', ''), '(^|[aeiouy])y', '\1Y', 'g') AS w,
               length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
               r1 + length(regexp_extract(w[r1 + 1:], '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
        FROM (SELECT DISTINCT token FROM kept_tokens)),
    step_0 AS (SELECT * REPLACE (regexp_replace(w, '''(s''?)?$', '') AS w) FROM marked),
    step_1a AS (
        SELECT * REPLACE (CASE
            WHEN w LIKE '%sses' OR regexp_matches(w, '..ie[ds]$') THEN left(w, -2)
            WHEN regexp_matches(w, '(ie[ds]|[aeiouy].*[^us]s)$') THEN left(w, -1)
            ELSE w END AS w)
        FROM step_0),
    step_1b AS (
        SELECT token, r1, r2, w AS singular, CASE
            WHEN ending LIKE 'eed%' THEN if(length(root) >= r1, root || 'ee', w)
            WHEN ending = '' OR NOT regexp_matches(root, '[aeiouy]') THEN w
            WHEN regexp_matches(root, '(at|bl|iz)$') THEN root || 'e'
            WHEN regexp_matches(root, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN left(root, -1)
            WHEN length(root) <= r1 AND regexp_matches(root, {_SHORT_SYLLABLE_PATTERN}) THEN root || 'e'
            ELSE root END AS w
        FROM (SELECT *, regexp_extract(w, '(eed|ed|ing)(ly)?$') AS ending,
                     left(w, length(w) - length(ending)) AS root FROM step_1a)),
    step_1c AS (SELECT * REPLACE (regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i') AS w) FROM step_1b),
    step_2 AS (
        SELECT token, r1, r2, singular, if(length(root) < r1, w, root || CASE
            WHEN ending = 'tional' THEN 'tion'
            WHEN ending IN ('enci', 'anci', 'abli', 'bli') THEN left(ending, -1) || 'e'
            WHEN ending IN ('entli', 'alli', 'ousli', 'fulli', 'lessli') THEN left(ending, -2)
            WHEN ending IN ('izer', 'ization') THEN 'ize'
            WHEN ending IN ('ational', 'ation', 'ator') THEN 'ate'
            WHEN ending IN ('alism', 'aliti') THEN 'al'
            WHEN ending IN ('fulness', 'ousness', 'iveness') THEN left(ending, 3)
            WHEN ending = 'iviti' THEN 'ive'
            WHEN ending = 'biliti' THEN 'ble'
            WHEN ending = 'ogi' AND root LIKE '%l' THEN 'og'
            WHEN ending = 'li' AND regexp_matches(root, '[cdeghkmnrt]$') THEN ''
            ELSE ending END) AS w
        FROM (SELECT *, regexp_extract(w, '(a?tional|[ea]nci|(ab|b|ent|al|ous|ful|less)?li|izer|'
                         || '(iz)?ation|ator|alism|(al|iv|bil)iti|(ful|ous|ive)ness|ogi)$') AS ending,
                     left(w, length(w) - length(ending)) AS root FROM step_1c)),
    step_3 AS (
        SELECT token, r1, r2, singular, if(length(root) < r1, w, root || CASE
            WHEN ending = 'tional' THEN 'tion'
            WHEN ending = 'ational' THEN 'ate'
            WHEN ending IN ('alize', 'icate', 'iciti', 'ical') THEN left(ending, 2)
            WHEN ending = 'ative' AND length(root) < r2 THEN ending
            ELSE '' END) AS w
        FROM (SELECT *, regexp_extract(w, '(a?tional|alize|ic(ate|iti|al)|ful|ness|ative)$') AS ending,
                     left(w, length(w) - length(ending)) AS root FROM step_2)),
    step_4 AS (
        SELECT token, r1, r2, singular,
               if(length(root) >= r2 AND (ending <> 'ion' OR root[-1] IN ('s', 't')), root, w) AS w
        FROM (SELECT *, regexp_extract(w, '(al|[ae]nce|er|ic|[ai]ble|ant|(e?m)?ent|ism|ate|iti|ous|'
                                          || 'ive|ize|ion)$') AS ending,
                     left(w, length(w) - length(ending)) AS root FROM step_3)),
    stems AS (
        SELECT token, coalesce(
            MAP {{'skis': 'ski', 'skies': 'sky', 'dying': 'die', 'lying': 'lie', 'tying': 'tie',
                 'idly': 'idl', 'gently': 'gentl', 'ugly': 'ugli', 'early': 'earli', 'only': 'onli',
                 'singly': 'singl'}}[token],
            CASE WHEN length(token) < 3
                      OR token IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN token
                 WHEN singular IN ('inning', 'outing', 'canning', 'herring', 'earring',
                                   'proceed', 'exceed', 'succeed') THEN singular
                 WHEN regexp_matches(w, '(e|ll)$') AND length(w) > r2 THEN left(w, -1)
                 WHEN w LIKE '%e' AND length(w) > r1
                      AND NOT regexp_matches(left(w, -1), {_SHORT_SYLLABLE_PATTERN}) THEN left(w, -1)
                 ELSE w END).replace('Y', 'y') AS stem
        FROM step_4)"""

# Derives the cleaned_tokens, kept_tokens, stemmed_tokens and processed_texts CTEs from texts (id, field, raw).
PROCESSED_TEXTS = f"""
    cleaned_tokens AS (
        SELECT id, field, unnest(found) AS token, generate_subscripts(found, 1) AS i
        FROM (SELECT id, field, {words(cleaned("raw"))} AS found FROM texts)),
    kept_tokens AS (
        SELECT * FROM cleaned_tokens
        WHERE token NOT IN (SELECT word FROM stop_words WHERE list_name = 'text')),
    {_STEMS},
    stemmed_tokens AS (SELECT id, field, stem AS token, i FROM kept_tokens JOIN stems USING (token)),
    processed_texts AS (
        SELECT id, field, coalesce(string_agg(token, ' ' ORDER BY i), '') AS content
        FROM texts LEFT JOIN stemmed_tokens USING (id, field) GROUP BY id, field)"""

ARTICLE_TEXTS = f"""
    filled AS (
        SELECT row_no, coalesce(COLUMNS(* EXCLUDE row_no), 'nan')
        FROM (SELECT * REPLACE (nullif(meta_keywords, '['''']') AS meta_keywords) FROM articles)),
    texts AS (
        SELECT row_no AS id, field, raw
        FROM (UNPIVOT filled ON {TEXT_COLUMNS} INTO NAME field VALUE raw))"""

# The preprocessed corpus, plus meta_text and an id alias for row_no.
CORPUS = f"""
    {ARTICLE_TEXTS}, {PROCESSED_TEXTS},
    corpus AS (
        SELECT *, concat_ws(' ', title, meta_keywords, meta_description, tags) AS meta_text
        FROM (SELECT * EXCLUDE (id, keywords, summary, {TEXT_COLUMNS}) FROM filled)
        JOIN (PIVOT processed_texts ON field IN ({TEXT_COLUMNS}) USING first(content) GROUP BY id)
          ON id = row_no)"""

# processed_texts for the union of article bodies and claims; id is a (dataset, record_no) struct.
BODIES_AND_CLAIMS = f"""
    texts AS (
        SELECT {{dataset: 'articles', record_no: row_no}} AS id, 'content' AS field,
               coalesce(content, 'nan') AS raw FROM articles
        UNION ALL
        SELECT {{dataset: 'claims', record_no: claim_no}}, 'content', coalesce(statement, 'nan')
        FROM claims),
    {PROCESSED_TEXTS}"""

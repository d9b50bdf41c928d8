"""DuckDB SQL equivalents of the plans in ``tokens``, plus exact baselines for the approximate plans."""

from presslens.plans.common_sql import CORPUS, TEXT_COLUMNS, statement, words

# One row per token occurrence at each preprocessing stage.
_STAGES = f"""
    stages AS (
        SELECT 'raw' AS stage, id, field, unnest({words("raw")}) AS token FROM texts
        UNION ALL SELECT 'cleaned', id, field, token FROM cleaned_tokens
        UNION ALL SELECT 'no_stop_words', id, field, token FROM kept_tokens
        UNION ALL SELECT 'stemmed', id, field, token FROM stemmed_tokens WHERE token <> '')"""

RAW_TOKEN_COUNTS_SQL = f"""
    SELECT token, count(*) AS n_occurrences
    FROM (SELECT unnest({words("text")}) AS token
          FROM (SELECT unnest([{TEXT_COLUMNS}]) AS text FROM articles))
    GROUP BY token"""

PROCESSED_TOKEN_COUNTS_SQL = statement(
    CORPUS,
    f"""SELECT token, count(*) AS n_occurrences
        FROM (SELECT unnest({words("content")}) AS token FROM processed_texts) GROUP BY token""",
)

EXACT_VOCABULARY_SIZES_SQL = statement(
    CORPUS,
    _STAGES,
    """SELECT stage, coalesce(field, 'all') AS field, count(DISTINCT token) AS size
       FROM stages WHERE stage IN ('raw', 'cleaned') GROUP BY stage, ROLLUP (stages.field)""",
)

STEM_DICTIONARY_SQL = statement(
    CORPUS,
    "SELECT token, stem, count(*) AS n_occurrences FROM kept_tokens JOIN stems USING (token) GROUP BY ALL",
)

TOKEN_COUNTS_SQL = (
    f"SELECT * FROM ({PROCESSED_TOKEN_COUNTS_SQL}) WHERE length(token) <= 30"
)

VOCABULARY_REDUCTION_SQL = statement(
    CORPUS,
    _STAGES,
    """SELECT stage_no, stage, count(DISTINCT token) AS vocabulary_size,
              1 - vocabulary_size / nullif(lag(vocabulary_size) OVER (ORDER BY stage_no), 0) AS reduction
       FROM (VALUES (0, 'raw'), (1, 'cleaned'), (2, 'no_stop_words'), (3, 'stemmed')) t(stage_no, stage)
       LEFT JOIN stages USING (stage) GROUP BY stage_no, stage""",
)

ZIPF_RANK_FREQUENCY_SQL = f"""
    SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY n_occurrences DESC, token) AS place,
           token, n_occurrences
    FROM (SELECT 'raw' AS stage, * FROM ({RAW_TOKEN_COUNTS_SQL})
          UNION ALL SELECT 'processed', * FROM ({PROCESSED_TOKEN_COUNTS_SQL}))
    QUALIFY place <= 10000"""

TOP_CONTENT_WORDS_SQL = statement(
    CORPUS,
    _STAGES,
    """SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, token) AS place,
              token, count(*) AS n_occurrences,
              count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
       FROM stages
       WHERE stage <> 'raw' AND field = 'content'
         AND id IN (SELECT row_no FROM articles WHERE content IS NOT NULL)
       GROUP BY stage, token QUALIFY place <= 100""",
)

TOKEN_LOOKUP_SQL = statement(
    CORPUS,
    f"""wanted AS (
        SELECT field, unnest(['<URL>', '<EMAIL>', '<DATE>', '<NUM>', 'report']) AS token
        FROM (SELECT unnest(string_split('{TEXT_COLUMNS}', ', ')) AS field))""",
    """SELECT field, token, count(id) AS n_occurrences, count(DISTINCT id) AS n_articles
       FROM wanted LEFT JOIN stemmed_tokens USING (field, token) GROUP BY ALL""",
)

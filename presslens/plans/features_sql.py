"""DuckDB reference queries for the plans in ``features``."""

from presslens.plans.common_sql import (
    BODIES_AND_CLAIMS,
    CORPUS,
    LABELLED_ARTICLES,
    lowercase_sql,
    statement,
    term_counts_sql,
)


def _top_terms_sql(counts_table: str, vocab_size: int, having: str = "true") -> str:
    return f"""(
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, n_occurrences, n_articles
        FROM (SELECT term, sum(n)::BIGINT AS n_occurrences, count(*) AS n_articles
              FROM {counts_table} GROUP BY term HAVING {having}
              ORDER BY n_occurrences DESC, term LIMIT {vocab_size}))"""


BAG_OF_WORDS = f"""
    {CORPUS}, counts AS {term_counts_sql("corpus")}, vocabulary AS {_top_terms_sql("counts", 10_000)}"""

_N_ARTICLES = "(SELECT count(*) FROM articles)"
_TFIDF = f"""
    {BODIES_AND_CLAIMS},
    counts AS {term_counts_sql("processed_texts", keep="length(token) > 1")},
    article_counts AS (SELECT * FROM counts WHERE id.dataset = 'articles'),
    vocabulary AS (
        SELECT *, ln((1 + {_N_ARTICLES}) / (1 + n_articles)) + 1 AS idf
        FROM {_top_terms_sql("article_counts", 100_000, f"count(*) BETWEEN 3 AND 0.95 * {_N_ARTICLES}")}),
    weights AS (
        SELECT id.*, term, term_index, x / sqrt(sum(x * x) OVER (PARTITION BY id)) AS weight
        FROM (SELECT *, (1 + ln(n)) * idf AS x FROM counts JOIN vocabulary USING (term)))"""

TERM_STATISTICS_SQL = statement(
    BAG_OF_WORDS,
    "SELECT term, sum(n)::BIGINT AS n_occurrences, count(*) AS n_articles FROM counts GROUP BY term",
)

BOW_VOCABULARY_SQL = statement(
    BAG_OF_WORDS, "SELECT term, term_index, n_occurrences FROM vocabulary"
)

BOW_FEATURES_SQL = statement(
    BAG_OF_WORDS,
    "SELECT id AS row_no, term, term_index, n AS n_occurrences FROM counts JOIN vocabulary USING (term)",
)

CONTENT_METADATA_FEATURES_SQL = statement(
    BAG_OF_WORDS,
    f"meta_counts AS {term_counts_sql('corpus', lowercase_sql('meta_text'))}",
    f"""SELECT id AS row_no, term_index AS feature_index, 'content' AS block, term, n AS n_occurrences
        FROM counts JOIN vocabulary USING (term)
        UNION ALL
        SELECT id, term_index + (SELECT count(*) FROM vocabulary), 'metadata', term, n
        FROM meta_counts JOIN {_top_terms_sql("meta_counts", 2_000)} USING (term)""",
)

TFIDF_VOCABULARY_SQL = statement(_TFIDF, "SELECT * FROM vocabulary")

TFIDF_FEATURES_SQL = statement(
    _TFIDF,
    "SELECT record_no AS row_no, term, weight FROM weights WHERE dataset = 'articles'",
)

TRANSFER_CLAIM_FEATURES_SQL = statement(
    _TFIDF,
    "SELECT record_no AS claim_no, term, term_index, weight FROM weights WHERE dataset = 'claims'",
)

ONE_HOT_CATEGORIES_SQL = statement(
    CORPUS,
    LABELLED_ARTICLES,
    """cells AS (
        SELECT row_no, unnest([1, 2, 3]) AS field_no, unnest(['domain', 'authors', 'source']) AS field,
               unnest([domain, authors, source]) AS value
        FROM corpus SEMI JOIN labelled_articles USING (row_no))""",
    """categories AS (
        SELECT field, value,
               if(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) <= 99,
                  value, '<OTHER>') AS category
        FROM cells GROUP BY field, value)""",
    """SELECT row_no, field, category,
              dense_rank() OVER (ORDER BY field_no, category) - 1 AS feature_index
       FROM cells JOIN categories USING (field, value)""",
)

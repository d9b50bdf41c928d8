"""DuckDB SQL equivalents of the plans in ``profiles``."""

from presslens.plans.common_sql import (
    CORPUS,
    LABELLED_ARTICLES,
    TEXT_COLUMNS,
    statement,
    words,
)
from presslens.sources.tables import ARTICLE_FIELDS, CLAIM_COUNTS, CLAIM_FIELDS


def _column_summary_sql(table: str, column: str) -> str:
    numeric_expr = column if column in CLAIM_COUNTS else "NULL::INT"
    quartiles = ", ".join(
        f"list_sort(list({numeric_expr}))[1 + ((count({numeric_expr}) - 1) * {q} + 2) // 4] AS q{q}"
        for q in (1, 2, 3)
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
               count({column}) AS n_values, count(*) - count({column}) AS n_nulls,
               min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
               avg({numeric_expr}) AS mean_value, stddev_samp({numeric_expr}) AS std_value, {quartiles}
        FROM {table}"""


COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    [_column_summary_sql("articles", column) for column in ARTICLE_FIELDS]
    + [_column_summary_sql("claims", column) for column in CLAIM_FIELDS]
)

COLUMN_PROFILE_SQL = statement(
    CORPUS,
    LABELLED_ARTICLES,
    " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, count(DISTINCT {column}) AS n_distinct,
                   count(*) FILTER ({column} = 'nan') AS n_missing,
                   avg(({column} = 'nan')::INT) AS missing_share
            FROM corpus SEMI JOIN labelled_articles USING (row_no)"""
        for column in f"domain, type, {TEXT_COLUMNS}, tags, source".split(", ")
    ),
)

TYPE_COUNTS_SQL = """
    SELECT type, count(*) AS n_articles, count(*) / sum(count(*)) OVER () AS share,
           row_number() OVER (ORDER BY count(*) DESC, type) AS place
    FROM (SELECT coalesce(type, 'nan') AS type FROM articles) GROUP BY type"""

DOMAIN_DISTRIBUTION_SQL = statement(
    LABELLED_ARTICLES,
    """SELECT coalesce(domain, 'nan') AS domain, count(*) AS n_articles,
              count(*) / sum(count(*)) OVER () AS share,
              count(*) FILTER (isfake = 0) AS n_real, count(*) FILTER (isfake = 1) AS n_fake,
              count(*) - count(isfake) AS n_unlabelled, count(*) - count(content) AS n_no_content
       FROM articles LEFT JOIN (SELECT row_no, isfake FROM labelled_articles) USING (row_no)
       GROUP BY 1""",
)

LATEST_UPDATE_YEAR_SQL = r"""
    SELECT max(year) AS latest_year, count(year) AS n_valid,
           count(updated_at) - count(year) AS n_invalid, count(*) - count(updated_at) AS n_null
    FROM (SELECT updated_at, CASE
              WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?')
                   AND updated_at[12:13] < '24' AND updated_at[1:4] > '0000'
              THEN year(try_cast(updated_at[1:10] AS DATE)) END AS year
          FROM articles)"""

REPEATED_ARTICLES_SQL = """
    SELECT min(row_no) AS first_row_no, count(*) AS n_copies, count(DISTINCT domain) AS n_domains,
           count(*) / (SELECT count(*) FROM articles) AS share, substr(content, 1, 100) AS opening
    FROM articles WHERE content IS NOT NULL GROUP BY content HAVING count(*) > 1"""

TEXT_LENGTH_MEANS_SQL = statement(
    CORPUS,
    " UNION ALL ".join(
        f"""SELECT '{field}' AS field, avg(len({words(column)})) AS mean_words,
                   avg(length({column})) AS mean_chars,
                   (SELECT avg(length(word)) FROM (SELECT unnest({words(column)}) AS word FROM corpus))
                       AS mean_word_length
            FROM corpus"""
        for field, column in {
            "content": "content",
            "title": "title",
            "metadata": "meta_text",
        }.items()
    ),
)

WORD_COUNT_HISTOGRAMS_SQL = statement(
    CORPUS,
    f"""counts AS (
        SELECT 'content' AS field, 100 AS bins, least(len({words("content")}), 2500) AS n FROM corpus
        UNION ALL SELECT 'title', 25, least(len({words("title")}), 25) FROM corpus)""",
    """ranges AS (
        SELECT field, bins, if(min(n) = max(n), min(n) - 0.5, min(n)) AS low,
               (greatest(max(n) - min(n), 1) / bins)::DECIMAL(9, 2) AS width
        FROM counts GROUP BY field, bins)""",
    """edges AS (
        SELECT field, bins, bin, low + bin * width AS lower_edge, lower_edge + width AS upper_edge
        FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges))""",
    """SELECT field, bin, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge,
              count(*) FILTER (n >= lower_edge AND (n < upper_edge OR bin = bins - 1)) AS n_articles
       FROM edges JOIN counts USING (field, bins) GROUP BY ALL""",
)

"""DuckDB reference queries for the plans in ``lengths``."""

from presslens.plans.common_sql import (
    LABELLED_ARTICLES,
    LABELLED_CLAIMS,
    ratio,
    statement,
)

_LENGTHS = f"""
    {LABELLED_ARTICLES}, {LABELLED_CLAIMS},
    lengths AS (
        SELECT 'articles' AS dataset, row_no, isfake, length(content) AS length
        FROM labelled_articles WHERE listed
        UNION ALL SELECT 'claims', claim_no, isfake, length(statement) FROM labelled_claims WHERE listed),
    bodies AS (SELECT * FROM lengths WHERE dataset = 'articles' AND length IS NOT NULL)"""

SORTED_LENGTHS_SQL = statement(
    _LENGTHS,
    """SELECT dataset, isfake, list(length ORDER BY length) AS lengths
       FROM lengths WHERE length IS NOT NULL GROUP BY ALL""",
)

DATASET_COMPARISON_SQL = statement(
    _LENGTHS,
    """SELECT dataset, coalesce(['real', 'fake'][isfake + 1], 'all') AS scope, count(*) AS n,
              avg(isfake) AS fake_share, median(length) AS median_length
       FROM lengths GROUP BY dataset, ROLLUP (isfake)""",
)

LENGTH_BIAS_REPORT_SQL = statement(
    _LENGTHS,
    """limits AS (
        SELECT ['min', 'q1', 'median', 'q3', 'max'][quarter + 1] AS point,
               sorted[1 + ((len(sorted) - 1) * quarter + 2) // 4] AS max_length
        FROM (SELECT sorted, unnest(range(5)) AS quarter
              FROM (SELECT list(length ORDER BY length) AS sorted FROM lengths
                    WHERE dataset = 'claims' AND length IS NOT NULL GROUP BY dataset)))""",
    f"""SELECT point, max_length, count(isfake) AS n_articles, count(*) FILTER (isfake = 1) AS n_fake,
               {ratio("n_fake", "n_articles")} AS fake_share
        FROM limits LEFT JOIN bodies ON length <= max_length GROUP BY point, max_length""",
)

FAKE_RATE_BY_LENGTH_SQL = statement(
    _LENGTHS,
    """SELECT DISTINCT length AS max_length, count(*) OVER so_far AS n_articles,
              (sum(isfake) OVER so_far)::BIGINT AS n_fake, n_fake / n_articles AS fake_share
       FROM bodies WINDOW so_far AS (ORDER BY length)""",
)

FAKE_RATE_BY_RANK_SQL = statement(
    _LENGTHS,
    """SELECT count(*) OVER so_far AS n_articles, length AS max_length,
              (sum(isfake) OVER so_far)::BIGINT AS n_fake, n_fake / n_articles AS fake_share
       FROM bodies WINDOW so_far AS (ORDER BY length, row_no)
       QUALIFY n_articles % 30 = 0 OR n_articles = count(*) OVER ()""",
)

"""DuckDB SQL equivalents of the plans in ``readability``."""

from presslens.plans.common_sql import (
    CORPUS,
    cleaned,
    readability_sql,
    snippet,
    statement,
    words,
)

LIX_SCORES_SQL = f"SELECT row_no, n_words, n_long, n_stops, lix, log_lix FROM {readability_sql('articles')}"

LOG_LIX_HISTOGRAMS_SQL = statement(
    CORPUS,
    """stages AS (SELECT 'raw' AS stage, content FROM articles WHERE content IS NOT NULL
                  UNION ALL SELECT 'processed', content FROM corpus)""",
    f"scores AS (SELECT stage, log_lix AS x FROM {readability_sql('stages')})",
    """ranges AS (
        SELECT stage, if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
               if(min(x) = max(x), 1, max(x) - min(x)) AS span
        FROM scores GROUP BY stage)""",
    """edges AS (
        SELECT stage, bin, low + span * bin / 1000 AS lower_edge,
               low + span * (bin + 1) / 1000 AS upper_edge
        FROM (SELECT *, unnest(range(1000)) AS bin FROM ranges))""",
    """SELECT stage, bin, lower_edge, upper_edge,
              count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 999)) AS n_articles
       FROM edges JOIN scores USING (stage) GROUP BY ALL""",
)

LIX_BY_DOMAIN_SQL = statement(
    """largest AS (SELECT domain FROM articles WHERE domain IS NOT NULL
                   GROUP BY domain ORDER BY count(*) DESC, domain LIMIT 50)""",
    f"""sites AS (
        SELECT if(domain IN (FROM largest), domain, '<OTHER>') AS domain, count(*) AS n_articles,
               1 + sum(coalesce(n_words, 0)) AS w,
               w / (1 + sum(coalesce(n_stops, 0))) + 100 * sum(coalesce(n_long, 0)) / w AS lix
        FROM {readability_sql("articles")} GROUP BY 1)""",
    "SELECT domain, n_articles, lix, row_number() OVER (ORDER BY lix DESC, domain) AS place FROM sites",
)

LIX_BAND_OUTLIERS_SQL = f"""
    SELECT row_no, domain, lix, {snippet("content")} AS snippet
    FROM {readability_sql("articles")} WHERE lix > 352 AND lix < 353"""

TEXT_STATISTIC_FEATURES_SQL = f"""
    SELECT row_no, length(content) AS n_chars, n_words, len({words("title")}) AS n_title_words, lix,
           len(regexp_extract_all(clean, '<EMAIL>')) AS n_emails,
           len(regexp_extract_all(clean, '<DATE>')) AS n_dates,
           len(regexp_extract_all(clean, '<URL>')) AS n_urls,
           len(regexp_extract_all(clean, '<NUM>')) AS n_numbers
    FROM (SELECT *, {cleaned("content")} AS clean FROM {readability_sql("articles")})"""

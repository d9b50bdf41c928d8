"""DuckDB SQL equivalents of the plans in ``scoring``."""

from presslens.plans.common_sql import (
    ACCURACY,
    BODIES_AND_CLAIMS,
    F1,
    LABELLED_ARTICLES,
    LABELLED_CLAIMS,
    OUTCOME_COUNTS,
    PROCESSED_TEXTS,
    SPACE_CHARACTERS,
    ratio,
    snippet,
    statement,
    term_counts_sql,
)

# CTEs that produce (id, model_name, score, prediction, verdict) for each row of processed_texts.
SCORES = f"""
    features AS (
        SELECT id, model_name, n AS x, weight
        FROM {term_counts_sql("processed_texts")} JOIN saved_weights USING (term)
        WHERE model_name = 'bow_logistic'
        UNION ALL
        SELECT id, model_name, x / sqrt(sum(x * x) OVER (PARTITION BY id)), weight
        FROM (SELECT *, (1 + ln(n)) * coalesce(idf, 1) AS x
              FROM {term_counts_sql("processed_texts", keep="length(token) > 1")}
              JOIN saved_weights USING (term) WHERE model_name = 'tfidf_svm')),
    scores AS (
        SELECT id, model_name, coalesce(total, 0) + coalesce(weight, 0) AS score,
               (score > 0)::INT AS prediction, if(score > 0, 'FAKE', 'REAL') AS verdict
        FROM (SELECT id, unnest(['bow_logistic', 'tfidf_svm']) AS model_name FROM processed_texts)
        LEFT JOIN (SELECT id, model_name, sum(x * weight) AS total FROM features GROUP BY ALL)
            USING (id, model_name)
        LEFT JOIN (SELECT * FROM saved_weights WHERE term = '<intercept>') USING (model_name))"""

SCORE_ARTICLES_SQL = statement(
    BODIES_AND_CLAIMS,
    SCORES,
    """SELECT id.record_no AS row_no, model_name, score, prediction, verdict
       FROM scores WHERE id.dataset = 'articles'""",
)

SCORE_ARTICLE_BUNDLES_SQL = statement(
    """pieces AS (SELECT file_name, unnest(parts) AS piece, generate_subscripts(parts, 1) AS i
                  FROM (SELECT file_name, string_split(body, '---') AS parts FROM article_bundles))""",
    f"""texts AS (
        SELECT {{file_name: file_name,
                article_no: row_number() OVER (PARTITION BY file_name ORDER BY i)}} AS id,
               '' AS field,
               regexp_replace(piece, '^[{SPACE_CHARACTERS}]+|[{SPACE_CHARACTERS}]+$', '', 'g') AS raw
        FROM pieces WHERE raw <> '')""",
    PROCESSED_TEXTS,
    SCORES,
    f"""SELECT id.file_name AS file_name, id.article_no AS article_no, {snippet("raw")} AS raw_snippet,
               {snippet("content")} AS processed_snippet, score, verdict
        FROM (SELECT * FROM texts JOIN processed_texts USING (id, field) JOIN scores USING (id))
        WHERE model_name = 'tfidf_svm'""",
)

SAVED_MODEL_TYPE_METRICS_SQL = statement(
    LABELLED_ARTICLES,
    f"""SELECT type, count(*) AS n_articles,
               (2000 * sum(prediction) // count(*) + 1) // 2 / 1000 AS mean_guess,
               round(avg(score), 3) AS mean_score
        FROM ({SCORE_ARTICLES_SQL}) JOIN labelled_articles USING (row_no)
        WHERE model_name = 'tfidf_svm' GROUP BY type""",
)

CROSS_DOMAIN_EVALUATION_SQL = statement(
    LABELLED_ARTICLES,
    LABELLED_CLAIMS,
    BODIES_AND_CLAIMS,
    SCORES,
    """truth AS (SELECT 'articles' AS dataset, row_no AS record_no, isfake
                 FROM labelled_articles WHERE listed
                 UNION ALL SELECT 'claims', claim_no, isfake FROM labelled_claims)""",
    """cells AS (SELECT model_name, unnest(['articles', 'claims']) AS dataset
                 FROM (SELECT unnest(['bow_logistic', 'tfidf_svm']) AS model_name))""",
    """judged AS (SELECT * FROM (SELECT id.*, model_name, prediction FROM scores)
                  JOIN truth USING (dataset, record_no))""",
    f"""SELECT *, {ACCURACY} AS accuracy, {ratio("tp", "tp + fp")} AS precision_rate,
               {ratio("tp", "tp + fn")} AS recall_rate, {F1} AS f1,
               first(f1) OVER (PARTITION BY model_name ORDER BY dataset) - f1 AS f1_drop
        FROM (SELECT model_name, dataset, {OUTCOME_COUNTS}
              FROM cells LEFT JOIN judged USING (model_name, dataset) GROUP BY ALL)""",
)

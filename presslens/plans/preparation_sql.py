"""DuckDB reference queries for the plans in ``preparation``."""

from presslens.plans.common_sql import (
    ARTICLE_TEXTS,
    CORPUS,
    LABELLED_ARTICLES,
    LABELLED_CLAIMS,
    PROCESSED_TEXTS,
    TEXT_COLUMNS,
    cleaned,
    readability_sql,
    statement,
)

CLEAN_ARTICLES_SQL = statement(
    ARTICLE_TEXTS,
    f"""SELECT row_no, {cleaned("COLUMNS(* EXCLUDE row_no)")}
        FROM (SELECT row_no, {TEXT_COLUMNS} FROM filled)""",
)

PREPROCESS_CORPUS_SQL = statement(
    CORPUS,
    """SELECT row_no, domain, type, url, content, scraped_at, inserted_at, updated_at,
              title, authors, meta_keywords, meta_description, tags, source
       FROM corpus""",
)

EXPORT_CORPUS_CSV_SQL = PREPROCESS_CORPUS_SQL

PREPARE_CLAIMS_SQL = statement(
    LABELLED_CLAIMS,
    "texts AS (SELECT claim_no AS id, '' AS field, coalesce(statement, 'nan') AS raw FROM claims)",
    PROCESSED_TEXTS,
    """SELECT claim_no, label, isfake, listed, content
       FROM labelled_claims JOIN processed_texts ON processed_texts.id = claim_no""",
)

METADATA_TEXT_SQL = statement(
    CORPUS, "SELECT row_no, meta_text, length(meta_text) AS n_chars FROM corpus"
)

ARTICLES_WITH_KEYWORDS_SQL = statement(
    ARTICLE_TEXTS,
    f"SELECT row_no, {TEXT_COLUMNS} FROM filled WHERE meta_keywords <> 'nan'",
)

SQL_TEXT_FUNCTIONS_SQL = statement(
    LABELLED_ARTICLES,
    f"""SELECT row_no, {cleaned("title")} AS clean_title, lix, isfake,
               if(listed, isfake, NULL) AS strict_isfake
        FROM {readability_sql("articles")}
        LEFT JOIN (SELECT row_no, isfake, listed FROM labelled_articles) USING (row_no)""",
)

"""DuckDB reference queries for the plans in ``incremental``, whose final results match the batch plans."""

from presslens.plans.common_sql import ACCURACY, F1, OUTCOME_COUNTS
from presslens.plans.neural_sql import LOGIT_PREDICTIONS_SQL
from presslens.plans.preparation_sql import PREPROCESS_CORPUS_SQL
from presslens.plans.scoring_sql import SCORE_ARTICLES_SQL
from presslens.plans.tokens_sql import PROCESSED_TOKEN_COUNTS_SQL, RAW_TOKEN_COUNTS_SQL

STREAM_PREPROCESS_ARTICLES_SQL = PREPROCESS_CORPUS_SQL

STREAM_TOKEN_COUNTS_SQL = RAW_TOKEN_COUNTS_SQL

STREAM_SCORE_ARTICLES_SQL = f"""
    SELECT row_no, domain, score, verdict
    FROM ({SCORE_ARTICLES_SQL}) JOIN articles USING (row_no) WHERE model_name = 'tfidf_svm'"""

STREAM_MODEL_METRICS_SQL = f"""
    SELECT *, {ACCURACY} AS accuracy, {F1} AS f1
    FROM (SELECT model_name, dataset, {OUTCOME_COUNTS} FROM ({LOGIT_PREDICTIONS_SQL}) GROUP BY ALL)"""

MERGE_TOKEN_COUNTS_SQL = PROCESSED_TOKEN_COUNTS_SQL

"""DuckDB SQL equivalent of the Naive Bayes plan, the only plan in ``training`` with a closed-form solution."""

from presslens.plans.common_sql import LABELLED_ARTICLES, statement
from presslens.plans.features_sql import BAG_OF_WORDS

NAIVE_BAYES_TERM_WEIGHTS_SQL = statement(
    BAG_OF_WORDS,
    LABELLED_ARTICLES,
    """priors AS (SELECT isfake, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
                  FROM labelled_articles GROUP BY isfake)""",
    "cells AS (SELECT *, unnest((SELECT list(term) FROM vocabulary)) AS term FROM priors)",
    """sums AS (SELECT isfake, term, sum(n)::BIGINT AS n
                FROM counts JOIN labelled_articles ON counts.id = row_no GROUP BY ALL)""",
    """SELECT isfake, term, coalesce(n, 0) AS n_occurrences,
              ln((n_occurrences + 1) / sum(n_occurrences + 1) OVER (PARTITION BY isfake))
                  AS log_likelihood,
              log_prior
       FROM cells LEFT JOIN sums USING (isfake, term)""",
)

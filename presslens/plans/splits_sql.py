"""DuckDB SQL equivalents of the plans in ``splits`` whose results do not depend on random sampling."""

from presslens.plans.common_sql import LABELLED_ARTICLES, statement

LABEL_ARTICLES_SQL = statement(
    LABELLED_ARTICLES,
    "SELECT row_no, type, isfake, if(isfake = 1, 'fake', 'real') AS label, listed FROM labelled_articles",
)

SPLIT_CLASS_BALANCE_SQL = f"""
    SELECT split, label, n_articles,
           (2000 * n_articles // sum(n_articles) OVER (PARTITION BY split) + 1) // 2 / 10 AS pct
    FROM (SELECT label, unnest(['train', 'val', 'test']) AS split,
                 unnest([train, (n - train) // 2, n - train - (n - train) // 2]) AS n_articles
          FROM (SELECT label, count(*) AS n, n * 8 // 10 AS train
                FROM ({LABEL_ARTICLES_SQL}) GROUP BY label))
    WHERE n_articles > 0"""

POSITIONAL_SLICES_SQL = statement(
    LABELLED_ARTICLES,
    """SELECT row_number() OVER (ORDER BY row_no) - 1 AS place,
              if(place < 20000, 'working', 'probe') AS portion, row_no, isfake, title
       FROM labelled_articles QUALIFY place < 25000
       UNION ALL SELECT 25000, 'example', NULL, 1, 'village elects a teapot as mayor'""",
)

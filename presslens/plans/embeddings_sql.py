"""DuckDB reference queries for the plans in ``embeddings``."""

from presslens.plans.common_sql import statement

POOL_TOKEN_VECTORS_SQL = statement(
    """positions AS (SELECT row_no, unnest(attention_mask) AS mask, unnest(token_vectors) AS vector
                     FROM (SELECT DISTINCT * FROM encoder_outputs))""",
    """cells AS (SELECT row_no, len(vector) AS width, generate_subscripts(vector, 1) - 1 AS dim,
                        unnest(vector)::DOUBLE AS x
                 FROM positions WHERE mask = 1)""",
    """SELECT row_no, dim, avg(x) AS val FROM cells GROUP BY ALL
       UNION ALL SELECT row_no, dim + width, max(x) FROM cells GROUP BY ALL""",
)

SCALE_VECTORS_SQL = f"""
    SELECT row_no, dim,
           if(min(val) OVER axis = max(val) OVER axis, 1, stddev_pop(val) OVER axis) AS std,
           val / std AS scaled
    FROM ({POOL_TOKEN_VECTORS_SQL}) WINDOW axis AS (PARTITION BY dim)"""

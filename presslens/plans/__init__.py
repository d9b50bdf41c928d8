"""Named analyses over a directory of tables. Each public function takes (spark, data_dir).

Plans that write data use a new subdirectory of ``spark.checkpoint.dir``. Modules ending in ``_sql``
contain equivalent DuckDB queries, which the tests use as reference implementations.
"""

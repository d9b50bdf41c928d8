"""DuckDB reference query for TSV ingestion. The CSV plans are tested against a simple reference reader."""

from presslens.sources.tables import CLAIM_COUNTS, CLAIM_FIELDS

_FIELDS = ", ".join(
    (
        f"try_cast(regexp_extract(f[{index}], '^[+-]?[0-9]+$') AS INT) AS {name}"
        if name in CLAIM_COUNTS
        else f"nullif(f[{index}], '') AS {name}"
    )
    for index, name in enumerate(CLAIM_FIELDS, start=1)
)

INGEST_CLAIM_TSV_SQL = rf"""
    SELECT file_name, nullif(regexp_extract(file_name, '(train|valid|test)\.tsv$', 1), '') AS origin,
           {_FIELDS}
    FROM (SELECT file_name, string_split(line, chr(9)) AS f
          FROM (SELECT file_name, unnest(regexp_split_to_array(body, '\r?\n')) AS line FROM claim_files)
          WHERE line <> '')
    WHERE len(f) <= 14"""

"""DuckDB SQL equivalents of ``plans.ingestion``. Lines are validated field by field."""

from ledger_risk.plans.features_sql import FEATURE_MATRIX
from ledger_risk.sources.deliveries import (
    ALL_FILE_SPECS,
    LABEL_FILES,
    PREDICTION_FILES,
    ROSTER_FILES,
    SUMMARY_FILES,
    TRANSACTION_FILES,
    FileSpec,
)

_KNOWN_FILES = ", ".join(
    f"('{file_name}', '{spec.name}', '{split}')"
    for spec in ALL_FILE_SPECS
    for file_name, split in spec.splits.items()
)
_KNOWN_COLUMNS = ", ".join(
    f"('{spec.name}', '{header}', '{field.dataType.simpleString()}')"
    for spec in ALL_FILE_SPECS
    for header, field in spec.columns.items()
)

_PARSED_CTES = rf"""
WITH known_files (file_name, kind, split_name) AS (VALUES {_KNOWN_FILES}),
known_columns (kind, header, type) AS (VALUES {_KNOWN_COLUMNS}),
all_lines AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY batch_id, file_name) AS is_header,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines JOIN known_files USING (file_name)
),
files AS (
    SELECT batch_id, file_name, kind, split_name, fields AS headers FROM all_lines WHERE is_header
),
data_lines AS (
    SELECT l.*, headers FROM all_lines l JOIN files USING (batch_id, file_name) WHERE NOT is_header
),
cells AS (
    SELECT batch_id, file_name, line_no, kind, unnest(headers) AS header, unnest(fields) AS text,
           generate_subscripts(fields, 1) AS place
    FROM data_lines
    WHERE len(fields) = len(headers)
),
bad_cells AS (
    SELECT batch_id, file_name, line_no, arg_min(header, place) AS bad_column
    FROM cells JOIN known_columns USING (kind, header)
    WHERE type <> 'string' AND text NOT IN ('', 'NaN') AND (
        regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(text AS DOUBLE))
        AND (type = 'double' OR try_cast(text AS DOUBLE) % 1 = 0)
        AND (type <> 'bigint' OR try_cast(text AS BIGINT) IS NOT NULL)
        AND (type <> 'int' OR try_cast(text AS INTEGER) IS NOT NULL)
    ) IS NOT TRUE
    GROUP BY ALL
),
parsed AS (
    SELECT *, CASE WHEN line_text = '' THEN 'empty'
                   WHEN len(fields) <> len(headers) THEN 'field_count'
                   WHEN bad_column IS NOT NULL THEN 'bad_number'
                   ELSE 'loaded' END AS verdict
    FROM data_lines LEFT JOIN bad_cells USING (batch_id, file_name, line_no)
)"""

_ROW_POS = (
    "row_number() OVER (PARTITION BY batch_id, file_name ORDER BY line_no) AS row_pos"
)


def _typed_rows_sql(spec: FileSpec, leading_cols: str) -> str:
    typed_cols = ", ".join(
        f"try_cast(nullif(nullif(fields[list_position(headers, '{header}')], ''), 'NaN')"
        f" AS {field.dataType.simpleString()}) AS {field.name}"
        for header, field in spec.columns.items()
    )
    return f"""{_PARSED_CTES}
SELECT {leading_cols}, {typed_cols} FROM parsed WHERE kind = '{spec.name}' AND verdict = 'loaded'"""


READ_TRANSACTIONS = _typed_rows_sql(TRANSACTION_FILES, "batch_id, split_name, line_no")
READ_SUMMARIES = _typed_rows_sql(SUMMARY_FILES, "batch_id, split_name, line_no")
READ_LABELS = _typed_rows_sql(LABEL_FILES, f"batch_id, split_name, {_ROW_POS}")
READ_ROSTER = _typed_rows_sql(ROSTER_FILES, f"batch_id, {_ROW_POS}")
READ_PREDICTIONS = _typed_rows_sql(PREDICTION_FILES, f"batch_id, {_ROW_POS}")

REJECTED_LINES = f"""{_PARSED_CTES}
SELECT batch_id, file_name, line_no, verdict AS reason, bad_column, line_text
FROM parsed
WHERE verdict IN ('field_count', 'bad_number')"""

LOAD_SPLITS = f"""{_PARSED_CTES},
absences AS (
    SELECT batch_id, file_name, kind, split_name,
           (count(*) FILTER (NOT list_contains(headers, header)))::INTEGER AS absent_columns
    FROM files JOIN known_columns USING (kind)
    GROUP BY ALL
)
SELECT batch_id, file_name, a.kind, a.split_name,
       count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'empty') AS empty_lines,
       count(*) FILTER (verdict IN ('field_count', 'bad_number')) AS rejected,
       count(*) FILTER (verdict = 'loaded') AS loaded,
       absent_columns
FROM absences a LEFT JOIN parsed USING (batch_id, file_name)
WHERE a.kind <> 'predictions'
GROUP BY ALL"""

FEATURE_MATRIX_FROM_FILES = f"""
WITH bank_txns AS (
    SELECT *, row_number() OVER (ORDER BY batch_id, line_no) AS txn_seq FROM ({READ_TRANSACTIONS})
),
supplied_summaries AS (
    SELECT * FROM ({READ_SUMMARIES})
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY split_name, account_id ORDER BY batch_id DESC, line_no DESC
    ) = 1
)
{FEATURE_MATRIX}"""

"""Parse raw CSV deliveries into typed rows.

A delivery is a directory of nine files: transactions and summaries for each split, labels for train
and val, and the roster. Columns are resolved by name from each file's header, so they may be
reordered, added or omitted. Malformed lines are rejected with a reason and never fail a job.
Headers are broadcast so that lines can be parsed without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledger_risk import schemas
from ledger_risk.domain import SPLITS, TEST, TRAIN, VAL
from ledger_risk.functions import csv_text
from ledger_risk.functions.values import sql_text, to_sql_string_list
from ledger_risk.operators.slicing import add_running_columns
from ledger_risk.runtime import broadcast_if_small, run_concurrently, materialize, spool
from ledger_risk.sources import tables
from ledger_risk.sources.text_files import read_delivery_folders

log = logging.getLogger(__name__)

FILE_KEYS = ["batch_id", "file_name"]

_MAX_WARNING_EXAMPLES = 10


@dataclass(frozen=True)
class FileSpec:
    """A file type's mappings from file names to splits and from CSV headers to schema fields."""

    name: str
    splits: Mapping[str, str]
    columns: Mapping[str, StructField]

    @property
    def selector(self) -> str:
        """SQL predicate that matches this spec's files."""
        return f"file_name IN ({to_sql_string_list(self.splits)})"

    @property
    def split_name(self) -> str:
        """SQL expression that maps a file name to its split."""
        cases = (
            f"WHEN {sql_text(file)} THEN '{split}'"
            for file, split in self.splits.items()
        )
        return f"CASE file_name {' '.join(cases)} END"

    @property
    def column_names(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.columns.values()]


def _headers(schema: StructType, **column_by_header: str) -> dict[str, StructField]:
    return {header: schema[column] for header, column in column_by_header.items()}


# File names and header names of the delivery format.
TRANSACTION_FILES = FileSpec(
    "transactions",
    {f"x_{split}.csv": split for split in SPLITS},
    _headers(
        schemas.TRANSACTIONS,
        AccountID="account_id",
        Hour="txn_hour",
        Action="txn_action",
        External="external_id",
        Amount="amount",
        OldBalance="old_balance",
        NewBalance="new_balance",
        UnauthorizedOverdraft="unauthorized_overdraft",
    ),
)
SUMMARY_FILES = FileSpec(
    "summaries",
    {f"x_{split}_aggregated.csv": split for split in SPLITS},
    _headers(
        schemas.SUMMARIES,
        AccountID="account_id",
        NumTransactions="num_transactions",
        AvgAmount="avg_amount",
        MaxAmount="max_amount",
        TotalIn="total_in",
        TotalOut="total_out",
        MaxIn="max_in",
        MaxCashOut="max_cash_out",
        MaxDebit="max_debit",
        MaxPayment="max_payment",
        MaxTransfer="max_transfer",
        MaxFreqH="max_freq_h",
        MaxFreqD="max_freq_d",
    ),
)
_FLAG_HEADERS = _headers(schemas.FLAGS, AccountID="account_id", Fraudster="fraudster")
LABEL_FILES = FileSpec(
    "labels", {"y_train.csv": TRAIN, "y_val.csv": VAL}, _FLAG_HEADERS
)
ROSTER_NAME = "roster.csv"
ROSTER_FILES = FileSpec("roster", {ROSTER_NAME: TEST}, _FLAG_HEADERS)
PREDICTION_FILES = FileSpec("predictions", {"predictions.csv": TEST}, _FLAG_HEADERS)

INPUT_FILE_SPECS = (TRANSACTION_FILES, SUMMARY_FILES, LABEL_FILES, ROSTER_FILES)
ALL_FILE_SPECS = (*INPUT_FILE_SPECS, PREDICTION_FILES)


def get_roster_file_spec(file_name: str = ROSTER_NAME) -> FileSpec:
    """Return the spec for a roster file named ``file_name``."""
    return replace(ROSTER_FILES, splits={file_name: TEST})


def get_input_file_specs(roster_name: str = ROSTER_NAME) -> tuple[FileSpec, ...]:
    """Return the specs for a delivery's nine input files, with the roster last."""
    return (*INPUT_FILE_SPECS[:-1], get_roster_file_spec(roster_name))


class Deliveries:
    """Parser for the files in a table of raw lines that match the given specs.

    Each file's header is the line with the lowest ``line_no``. Set ``numbered_from_one`` to skip
    that lookup when line numbers are known to start at 1.
    """

    def __init__(
        self,
        lines: DataFrame,
        specs: Sequence[FileSpec] = ALL_FILE_SPECS,
        *,
        numbered_from_one: bool = False,
    ):
        self.kinds = tuple(specs)
        self._all_lines = lines
        self._lines = lines.where(" OR ".join(spec.selector for spec in specs))
        first_lines = self._lines.groupBy(*FILE_KEYS).agg(
            F.expr("min(line_no) AS line_no")
        )
        max_header_df = first_lines.selectExpr("coalesce(max(line_no), 0)")
        max_header_no = 1 if numbered_from_one else max_header_df.first()[0]
        self._headers = materialize(
            self._lines.where(f"line_no <= {max_header_no}")
            .groupBy(*FILE_KEYS)
            .agg(
                F.expr("min(line_no) AS header_no"),
                F.expr("min_by(line_text, line_no) AS text"),
            )
            .selectExpr(
                *FILE_KEYS, "header_no", f"{csv_text.split_fields('text')} AS header"
            )
        )
        self._file_count = self._headers.count()
        self._parsed = {
            layout: self._parse(spec)
            for layout, spec in _merge_specs_by_columns(specs).items()
        }

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        specs: Sequence[FileSpec] = ALL_FILE_SPECS,
    ) -> Deliveries:
        """Load the raw lines table at ``location``, falling back to CSV files if it is absent."""
        if tables.CSV_LINES.exists(spark, location):
            return cls(tables.CSV_LINES.read(spark, location), specs)
        return cls(
            read_delivery_folders(spark, location), specs, numbered_from_one=True
        )

    def store(self) -> None:
        """Materialize the parsed lines for jobs that read them more than once."""
        pruned_dfs = (
            parsed.withColumn(
                "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
            )
            for parsed in self._parsed.values()
        )
        stored_dfs = run_concurrently(
            self._lines.sparkSession, (partial(spool, df) for df in pruned_dfs)
        )
        self._parsed = dict(zip(self._parsed, stored_dfs, strict=True))

    def rows(self, spec: FileSpec) -> DataFrame:
        """Return ``batch_id``, ``split_name``, ``line_no`` and typed values for each valid line."""
        valid_df = self._parsed[tuple(spec.columns)].where(
            f"{spec.selector} AND reason IS NULL"
        )
        return valid_df.selectExpr(
            "batch_id",
            f"{spec.split_name} AS split_name",
            "line_no",
            *spec.column_names,
        )

    def numbered_rows(self, spec: FileSpec) -> DataFrame:
        """Like :meth:`rows`, but with ``row_pos`` numbering each file's valid lines from 1."""
        partition_cols = ("batch_id", "split_name")
        valid_df = materialize(self.rows(spec))
        numbered_df = add_running_columns(
            valid_df, partition_cols, ("line_no",), position="row_pos"
        )
        return numbered_df.select(*partition_cols, "row_pos", *spec.column_names)

    def transactions(self) -> DataFrame:
        """Return the transaction rows, logging a warning if any file lacks the overdraft column."""
        affected_files = self._headers.where(
            f"{TRANSACTION_FILES.selector} AND NOT array_contains(header, 'UnauthorizedOverdraft')"
        )
        _warn_about_files(
            affected_files.select(*FILE_KEYS),
            "transaction files have no UnauthorizedOverdraft column",
        )
        return self.rows(TRANSACTION_FILES)

    def rejected_lines(self) -> DataFrame:
        """Return each malformed line's raw text, rejection reason and leftmost invalid column."""
        columns = [*FILE_KEYS, "line_no", "reason", "bad_column", "line_text"]
        parsed_dfs = (lines.selectExpr(*columns) for lines in self._parsed.values())
        return reduce(DataFrame.union, parsed_dfs).where("reason IS NOT NULL")

    def files(self) -> DataFrame:
        """Return each file's type, split and number of expected columns missing from its header."""
        metadata_dfs = (
            self._headers.where(spec.selector).selectExpr(
                *FILE_KEYS,
                f"'{spec.name}' AS kind",
                f"{spec.split_name} AS split_name",
                f"size(array_except(array({to_sql_string_list(spec.columns)}), header)) AS absent_columns",
            )
            for spec in self.kinds
        )
        return reduce(DataFrame.union, metadata_dfs)

    def batches_with(self, spec: FileSpec) -> DataFrame:
        """Return each ``batch_id`` that has a file matching ``spec``, even a header-only one."""
        return self._headers.where(spec.selector).select("batch_id").distinct()

    def line_counts(self) -> DataFrame:
        """Count the total and empty lines in each file, excluding the header."""
        return (
            self._with_headers(self._lines, self._headers.drop("header"))
            .groupBy(*FILE_KEYS)
            .agg(
                F.expr("count_if(line_no > header_no) AS data_lines"),
                F.expr(
                    "count_if(line_no > header_no AND line_text = '') AS empty_lines"
                ),
            )
        )

    def report_missing_files(self, specs: Sequence[FileSpec]) -> None:
        """Log a warning if any delivery is missing a file listed in ``specs``."""
        expected_names = to_sql_string_list(
            name for spec in specs for name in spec.splits
        )
        missing_files = (
            self._all_lines.select("batch_id")
            .distinct()
            .selectExpr("batch_id", f"explode(array({expected_names})) AS file_name")
            .join(
                broadcast_if_small(self._headers.select(*FILE_KEYS), self._file_count),
                FILE_KEYS,
                "anti",
            )
        )
        _warn_about_files(missing_files, "expected files are missing")

    def _with_headers(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        return lines.join(broadcast_if_small(headers, self._file_count), FILE_KEYS)

    def _parse(self, spec: FileSpec) -> DataFrame:
        """Parse each non-empty data line into typed values, ``reason`` and ``bad_column``."""
        columns = spec.column_names
        column_positions = self._headers.where(spec.selector).selectExpr(
            *FILE_KEYS,
            "header_no",
            "size(header) AS width",
            *(
                f"int(nullif(array_position(header, '{header}'), 0)) AS at_{field.name}"
                for header, field in spec.columns.items()
            ),
        )
        invalid_fields_sql = ", ".join(
            f"IF(text_{field.name} IS NOT NULL AND {field.name} IS NULL,"
            f" struct(at_{field.name} AS position, '{header}' AS header), NULL)"
            for header, field in spec.columns.items()
            if not isinstance(field.dataType, StringType)
        )
        validation_sql = """
            CASE WHEN NOT fits THEN 'field_count' WHEN bad IS NOT NULL THEN 'bad_number' END
                AS reason,
            IF(fits, bad.header, NULL) AS bad_column"""
        return (
            self._with_headers(self._lines.where(spec.selector), column_positions)
            .where("line_no > header_no AND line_text != ''")
            .selectExpr("*", f"{csv_text.split_fields('line_text')} AS fields")
            .selectExpr(
                "*",
                "size(fields) = width AS fits",
                *(
                    f"{csv_text.get_field_text('fields', f'at_{c}')} AS text_{c}"
                    for c in columns
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{csv_text.parse_value(f'text_{field.name}', field.dataType)} AS {field.name}"
                    for field in spec.columns.values()
                ),
            )
            .selectExpr("*", f"least(NULL, {invalid_fields_sql}) AS bad")
            # The generator blocks predicate pushdown, so downstream filters cannot re-run parsing.
            .selectExpr(
                *FILE_KEYS,
                "line_no",
                "line_text",
                f"inline(array(struct({', '.join(columns)}, {validation_sql})))",
            )
        )


def _merge_specs_by_columns(
    specs: Sequence[FileSpec],
) -> dict[tuple[str, ...], FileSpec]:
    """Merge specs with identical columns so their files are parsed in a single scan."""
    merged: dict[tuple[str, ...], FileSpec] = {}
    for spec in specs:
        existing = merged.get(tuple(spec.columns), spec)
        merged[tuple(spec.columns)] = replace(
            existing, splits={**existing.splits, **spec.splits}
        )
    return merged


def _warn_about_files(files: DataFrame, message: str) -> None:
    examples = files.orderBy(*FILE_KEYS).take(_MAX_WARNING_EXAMPLES)
    if examples:
        count = (
            files.count() if len(examples) == _MAX_WARNING_EXAMPLES else len(examples)
        )
        paths = ", ".join(f"{file.batch_id}/{file.file_name}" for file in examples)
        log.warning(
            "%d %s: %s%s",
            count,
            message,
            paths,
            ", ..." if count > len(examples) else "",
        )

"""Flag files: ``AccountID,Fraudster`` CSV with one header, in roster order.

A file is written as a folder of consecutive parts, so that no task has to hold it all. Only the
first part has the header, and the parts joined in name order are the file. A small file has one.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledger_risk.sources.deliveries import PREDICTION_FILES, Deliveries
from ledger_risk.sources.outputs import Output
from ledger_risk.sources.text_files import read_lines

log = logging.getLogger(__name__)

# IDs are written verbatim and quoted only if they contain a comma, quote or line break.
# The writer also quotes a leading comment character, so that is set to a control character.
_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "comment": "\x01",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_flags(
    flags: DataFrame, output: Output, batches: DataFrame | None = None
) -> None:
    """Atomically replace the flag file at ``output`` using :func:`write_flags`."""
    with output.publish() as staging_dir:
        write_flags(flags, staging_dir, batches)
    log.info("Wrote the flags to %s", output.location)


def write_flags(
    flags: DataFrame, output_dir: str, batches: DataFrame | None = None
) -> None:
    """Write ``flags`` to a new directory in ``row_pos`` order, with a header even if empty.

    If ``batches`` is given, partition by ``batch_id`` so each delivery gets its own flag file.
    """
    partition_cols = [] if batches is None else ["batch_id"]
    files = flags.sparkSession.sql("SELECT 1") if batches is None else batches
    headers = files.selectExpr(
        *partition_cols, "bigint(NULL)", "'AccountID'", "'Fraudster'"
    )
    rows = flags.selectExpr(
        *partition_cols, "row_pos", "account_id", "string(fraudster) AS fraudster"
    )
    lines = rows.union(headers).orderBy(*partition_cols, "row_pos").drop("row_pos")
    lines.write.options(**_CSV_OPTIONS).partitionBy(*partition_cols).csv(output_dir)


def read_flag_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a flag file as ``line_no`` and ``line_text`` columns."""
    return read_lines(spark, location, as_one_file=True).select("line_no", "line_text")


def read_flag_file(spark: SparkSession, location: str) -> DataFrame:
    """Parse a flag or roster file, regardless of its name, into rows matching ``schemas.FLAGS``."""
    [file_name] = PREDICTION_FILES.splits
    lines = read_flag_lines(spark, location)
    lines = lines.selectExpr("0L AS batch_id", f"'{file_name}' AS file_name", "*")
    delivery = Deliveries(lines, [PREDICTION_FILES], numbered_from_one=True)
    if rejected_count := delivery.rejected_lines().count():
        log.warning("%d unreadable lines of %s were left out", rejected_count, location)
    return delivery.numbered_rows(PREDICTION_FILES).select(
        "row_pos", "account_id", "fraudster"
    )

"""Read text files as numbered lines, preserving order when large files are read in parallel."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.runtime import broadcast_if_small, materialize, spool
from ledger_risk.sources import filesystem


def read_lines(
    spark: SparkSession, location: str, *, as_one_file: bool = False
) -> DataFrame:
    """Read CSV files under ``location`` as ``file_path``, 1-based ``line_no`` and ``line_text``.

    With ``as_one_file``, any file name is accepted and line numbers continue across a directory's
    files in name order, matching the part file order of a sorted Spark output.
    """
    glob_filter = None if as_one_file else "*.{csv,csv.gz}"
    raw_df = spark.read.text(
        location, recursiveFileLookup=True, pathGlobFilter=glob_filter
    )
    # IDs are consecutive within a file block. Write them to disk so recomputation can't alter them.
    lines = spool(
        raw_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS read_id",
            "value AS line_text",
        )
    )
    block_stats = lines.groupBy("file_path", "block").agg(
        F.expr("count(*) AS lines"), F.expr("max(read_id) AS last_id")
    )
    partition_key = (
        "regexp_replace(file_path, '[^/]*$', '')" if as_one_file else "file_path"
    )
    window = (
        f"PARTITION BY {partition_key} ORDER BY length(file_path), file_path, block"
    )
    offsets = materialize(
        block_stats.selectExpr(
            "file_path", "block", f"sum(lines) OVER ({window}) - last_id AS shift"
        )
    )
    lines_with_offsets = lines.join(
        _broadcast_files_if_small(offsets), ["file_path", "block"]
    )
    return lines_with_offsets.selectExpr(
        "file_path", "read_id + shift AS line_no", "line_text"
    )


def read_delivery_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all deliveries under ``root`` into rows matching ``schemas.LINES``.

    Each immediate subdirectory with a numeric suffix is a delivery, with that number as its
    ``batch_id``. All other files belong to delivery 0. Deliveries may have nested directories, but
    file names must be unique within a delivery.
    """
    lines = read_lines(spark, root)
    decoded_path = F.expr("url_decode(replace(file_path, '+', '%2B'))")
    root_pattern = re.escape(filesystem.get_absolute_path(spark, root).rstrip("/"))
    batch_id = F.regexp_extract(decoded_path, root_pattern + "/[^/]*?([0-9]+)/", 1)
    files = materialize(
        lines.select("file_path")
        .distinct()
        .select(
            "file_path",
            F.when(batch_id == "", 0)
            .otherwise(batch_id.cast("bigint"))
            .alias("batch_id"),
            F.regexp_extract(decoded_path, r"([^/]+\.csv)(\.gz)?$", 1).alias(
                "file_name"
            ),
        )
    )
    duplicate = (
        files.groupBy("batch_id", "file_name").count().where("count > 1").first()
    )
    if duplicate:
        raise ValueError(
            f"Delivery {duplicate.batch_id} in {root} has several {duplicate.file_name} files"
        )
    return lines.join(_broadcast_files_if_small(files), "file_path").select(
        "batch_id", "file_name", "line_no", "line_text"
    )


def _broadcast_files_if_small(files: DataFrame) -> DataFrame:
    size_stats = files.selectExpr(
        "count(*)", "coalesce(sum(octet_length(file_path)), 0)"
    ).first()
    return broadcast_if_small(files, *size_stats)

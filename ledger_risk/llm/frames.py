"""DataFrame helpers that avoid name collisions with the caller's columns.

All operators in this subpackage follow one rule: an output column replaces any input column of the
same name. Other input columns pass through unchanged and never cause a conflict.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_risk.operators.slicing import look_up
from ledger_risk.runtime import session_settings, spool

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return spool(df, compression="zstd")


def document_key(*extra_cols: str) -> Column:
    """Build a non-null key that identifies documents even when ids are duplicated or null.

    The key is a struct of the id and a 64-bit hash of the text and ``extra_cols``.
    """
    content_hash = F.xxhash64(F.xxhash64("text"), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("variant")
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    temp_col = _temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def join_by_document_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``lookup_df``, which must have at most one row per document ``key``."""
    key_col = _temp_column_name()
    return _join_on_key(docs, lookup_df, key_col, "left").drop(key_col)


def select_documents_by_key(
    docs: DataFrame, lookup_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner join ``docs`` to ``lookup_df`` and keep one row per document ``key``.

    ``extra_cols`` must match the columns used to build the keys.
    """
    key_col = _temp_column_name()
    row_num_col = _temp_column_name()
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    numbered_df = _join_on_key(
        docs, lookup_df, key_col, "inner", *extra_cols
    ).withColumn(row_num_col, row_num)
    return numbered_df.where(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str, having: str = "true"
) -> DataFrame:
    """Add per-group SQL aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window function, this never shuffles a whole group into one task. ``df`` is scanned
    several times, so pass a materialized DataFrame.
    """
    agg_df = materialize(df.groupBy(*keys).agg(*map(F.expr, agg_exprs)).where(having))
    return look_up(df, agg_df, keys, "inner")


def _join_on_key(
    docs: DataFrame, lookup_df: DataFrame, key_col: str, how: str, *extra_cols: str
) -> DataFrame:
    temp_names = {
        name: _temp_column_name() for name in lookup_df.columns if name != "key"
    }
    renamed_df = lookup_df.withColumnsRenamed({"key": key_col, **temp_names})
    # Cast to the exact stored key type so downstream operations can reuse the join's shuffle.
    keyed_df = docs.withColumn(
        key_col, document_key(*extra_cols).cast(lookup_df.schema["key"].dataType)
    )
    joined_df = keyed_df.join(renamed_df, key_col, how)
    restored_cols = {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    return joined_df.withColumns(restored_cols).drop(*temp_names.values())


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"

"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_risk.operators.neighbours import BLOCK_ROWS_SETTING
from ledger_risk.operators.slicing import LARGE_GROUP_SETTING
from ledger_risk.runtime import BROADCAST_LIMIT_SETTING, create_literal_df, new_work_dir
from ledger_risk.sources import tables

ALL_TABLES = (
    tables.TRANSACTIONS,
    tables.SUMMARIES,
    tables.LABELS,
    tables.ROSTER,
    tables.SAVED_FLAGS,
    tables.SCORES,
    tables.CSV_LINES,
    *tables.LATER_MONTH,
)

# With these limits a few hundred rows take the routes that otherwise only huge inputs take.
LARGE_SCALE_CONF = {
    LARGE_GROUP_SETTING: 8,
    BLOCK_ROWS_SETTING: 7,
    BROADCAST_LIMIT_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """A DataFrame of the given rows."""
    return create_literal_df(
        spark, rows, StructType.fromDDL(schema) if type(schema) is str else schema
    )


def write_parquet(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    """Write rows as a single Parquet file."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables. Those not given are empty."""
    for source in ALL_TABLES:
        rows = rows_by_table.get(source.name, [])
        write_parquet(Path(source.location(str(folder))), source.schema, rows)
    return str(folder)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """The result of DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for source in ALL_TABLES:
            connection.read_parquet(source.location(data_dir)).create_view(source.name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_jobs(
    spark: SparkSession, data_dir: str, jobs: Iterable[Callable]
) -> dict[str, Future]:
    """Run jobs side by side. Each outcome holds a job's result as an Arrow table, or its error."""

    def run(job: Callable) -> pa.Table:
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {job.__name__: pool.submit(run, job) for job in jobs}


def collect_records(rows: DataFrame) -> list[dict]:
    """A DataFrame's rows as dictionaries."""
    return [row.asDict() for row in rows.collect()]


def collect_by_account(rows: DataFrame) -> dict[str, dict]:
    """A DataFrame's rows by account id."""
    return {row["account_id"]: row for row in collect_records(rows)}


def assert_same_rows(
    actual: Sequence[dict],
    expected: Sequence[dict],
    leeway: Mapping[str, float] | None = None,
) -> None:
    """Both hold the same columns and rows, in any row order, up to floating-point noise.

    ``leeway`` allows single columns a larger absolute difference.
    """
    leeway = leeway or {}
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_rank), sorted(expected, key=_rank), strict=True
    ):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        differing = {
            name: (value, wanted[name])
            for name, value in got.items()
            if not _is_close(value, wanted[name], leeway.get(name, 1e-9))
        }
        assert not differing, f"{differing} in {got}"


def reference_roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """The share of positive-negative pairs that are in the right order, by comparing all pairs."""
    positives = [score for score, label in zip(scores, labels, strict=True) if label]
    negatives = [
        score for score, label in zip(scores, labels, strict=True) if not label
    ]
    wins = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return wins / (len(positives) * len(negatives))


def f1_at_threshold(
    threshold: float, scores: Sequence[float], labels: Sequence[int]
) -> float:
    """F1 of flagging the scores that reach the threshold."""
    flagged = [
        label for score, label in zip(scores, labels, strict=True) if score >= threshold
    ]
    return 2 * sum(flagged) / (len(flagged) + sum(labels))


def list_spool_folders(spark: SparkSession) -> set[Path]:
    """The intermediate tables that this session has in the shared folder."""
    return set(
        Path(new_work_dir(spark, "spool").removeprefix("file:")).parent.glob("spool-*")
    )


def physical_plan(rows: DataFrame) -> str:
    """The text of a DataFrame's physical plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _rank(row: dict) -> tuple:
    exact = [repr(value) for value in row.values() if isinstance(value, str | int)]
    rounded = [f"{value:.6e}" for value in row.values() if isinstance(value, float)]
    return exact, rounded


def _is_close(a: object, b: object, leeway: float = 1e-9) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=leeway)
    return type(a) is type(b) and a == b

"""Spark session setup and execution helpers shared by all jobs.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_risk.sources import filesystem

P = ParamSpec("P")
T = TypeVar("T")

BROADCAST_LIMIT_SETTING = "spark.ledger_risk.broadcastBytes"
CONCURRENCY_SETTING = "spark.ledger_risk.concurrentJobs"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_DEFAULT_CONCURRENCY = 8
_BYTES_PER_FIELD = 16

_spool_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_spools: ContextVar[list[DataFrame]] = ContextVar("step_spools")

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("ledger_risk")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_int_setting(spark: SparkSession, key: str, default: int) -> int:
    """Read an integer setting from the session config, falling back to ``default``."""
    return int(spark.conf.get(key, str(default)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        get_int_setting(
            spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 1
        ),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="ledger-risk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/ledger_risk/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so they can be reused without recomputation."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    Unlike a checkpoint, the copy has accurate size statistics and supports column pruning. This
    suits wide tables, and loops where the optimizer's size estimates would otherwise compound.
    """
    spark = rows.sparkSession
    location = new_work_dir(spark, "spool")
    rows.write.parquet(location, compression=compression)
    spooled_df = spark.read.schema(rows.schema).parquet(location)
    _spool_dirs[spooled_df] = location
    _step_spools.get([]).append(spooled_df)
    return spooled_df


def delete_spools(*spools: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`spool`. Do not read them afterwards.

    Any other DataFrame raises KeyError, so this can never delete a job's input or output.
    """
    for df in spools:
        filesystem.remove(df.sparkSession, _spool_dirs.pop(df))


def self_cleaning(step: Callable[P, T]) -> Callable[P, T]:
    """Decorate a step to delete the spools written by its thread, on success or failure.

    A returned DataFrame is spooled before cleanup and retained until an enclosing step ends.
    Any other return value must not contain DataFrames that depend on the step's spools.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        spools: list[DataFrame] = []
        parent_spools = _step_spools.get([])
        token = _step_spools.set(spools)
        try:
            result = step(*args, **kwargs)
            if isinstance(result, DataFrame):
                result = result if result in _spool_dirs else spool(result)
                if result in spools:
                    spools.remove(result)
                    parent_spools.append(result)
            return result
        finally:
            _step_spools.reset(token)
            delete_spools(*(df for df in spools if df in _spool_dirs))

    return wrapper


def broadcast_if_small(
    rows: DataFrame, row_count: int, text_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint if the size estimated from ``row_count`` is within the limit.

    ``text_bytes`` is the measured total size of any fields longer than an ID. A DataFrame over the
    limit is returned without a hint, for use in a regular shuffle join.
    """
    estimated_bytes = row_count * len(rows.schema) * _BYTES_PER_FIELD + text_bytes
    limit = get_int_setting(
        rows.sparkSession, BROADCAST_LIMIT_SETTING, _DEFAULT_BROADCAST_BYTES
    )
    return F.broadcast(rows) if estimated_bytes <= limit else rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    max_workers = get_int_setting(spark, CONCURRENCY_SETTING, _DEFAULT_CONCURRENCY)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

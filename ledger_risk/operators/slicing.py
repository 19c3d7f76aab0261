"""Skew-tolerant row numbers, running totals, lag values and lookup joins.

A plain window sorts each group in one task, which fails when one account, file or model holds a
large share of a table. This module range-partitions such skewed groups into slices by sort order.
Each slice is windowed independently, and a small table with one row per slice carries counts, sums
and last values across slice boundaries. Other groups are not split, and without skew the plan is a
plain window.

As in Spark's own range partitioning, sampling only determines the boundaries. Every row is
processed, and the result does not depend on the boundaries. The input is read more than once, so
pass a file scan or a materialized table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.domain import SEED
from ledger_risk.functions.values import sql_text, to_sql_string_list
from ledger_risk.runtime import get_int_setting, get_shuffle_partitions, spool

SortColumns = Sequence[str]
Expressions = Mapping[str, str]

LARGE_GROUP_SETTING = "spark.ledger_risk.largeGroupRows"

SO_FAR = "ROWS UNBOUNDED PRECEDING"
WHOLE_GROUP = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# A task sorts this many rows in a fraction of a second.
_LEAST_LARGE_GROUP_ROWS = 50_000

# A table of any size has at most about _MAX_LARGE_GROUPS * _SLICES_AT_LIMIT slices. This caps the
# size of the boundary list and the per-slice table, which are both sent to every task.
_MAX_LARGE_GROUPS = 16_384
_SLICES_AT_LIMIT = 8
_PROBES_AT_LIMIT = 32 * _SLICES_AT_LIMIT

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedGroups:
    """A DataFrame, its grouping keys, and its skewed groups (more than about ``limit`` rows).

    ``large`` holds the key hashes of the skewed groups; a collision only slices an extra group.
    ``leading`` holds their values of the first key, enabling predicate pushdown to the file scan.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    limit: int
    large: tuple[int, ...] = ()
    leading: tuple = ()

    @property
    def is_large(self) -> str:
        """SQL predicate matching the rows of skewed groups."""
        if not self.large:
            return "false"
        predicate = f"{_group_hash_sql(self.keys)} IN ({', '.join(f'{value}L' for value in self.large)})"
        if all(isinstance(value, str) for value in self.leading):
            key = self.keys[0]
            predicate = f"{key} IS NOT NULL AND {key} IN ({to_sql_string_list(self.leading)}) AND {predicate}"
        return f"({predicate})"

    def apart(self, *, store: bool = False) -> tuple[SlicedGroups, SlicedGroups | None]:
        """Split into non-skewed and skewed groups; the latter is None if there is no skew.

        Set ``store`` to materialize the skewed rows once when they will be read repeatedly.
        """
        if not self.large:
            return self, None
        non_skewed = SlicedGroups(
            self.rows.where(f"NOT {self.is_large}"), self.keys, self.limit
        )
        skewed_rows = self._only_large(self.rows)
        return non_skewed, replace(
            self, rows=spool(skewed_rows) if store else skewed_rows
        )

    def look_up(self, lookup_table: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to a ``lookup_table`` with one or a few rows per key.

        Skewed groups avoid a shuffle: their few matching lookup rows are broadcast. Adaptive query
        execution cannot be relied on for this, because it does not optimise a skewed join if one
        side comes directly from an aggregate on the same keys.
        """
        non_skewed, skewed = self.apart()
        joined = non_skewed.rows.join(lookup_table, list(self.keys), how)
        if skewed:
            broadcast_lookup = F.broadcast(self._only_large(lookup_table))
            joined = joined.unionByName(
                skewed.rows.join(broadcast_lookup, list(self.keys), how)
            )
        return joined

    def window(self, order_by: SortColumns) -> str:
        """Build a per-slice SQL window spec for :meth:`scan` output. It needs no extra shuffle."""
        return _window_spec_sql(
            (*self.keys, _SLICE) if self.large else self.keys, order_by
        )

    def scan(
        self,
        order_by: SortColumns,
        *,
        position: str | None = None,
        running: Expressions | None = None,
        totals: Expressions | None = None,
        previous: Expressions | None = None,
    ) -> DataFrame:
        """Add the requested window columns over each group, sorted by ``order_by``.

        The sort is ascending with nulls last, and should have no ties within a group.
        ``position`` names a 1-based row number column. The other arguments map output column names
        to SQL expressions: ``running`` for cumulative sums including the current row, ``totals``
        for sums over the whole group, and ``previous`` for values lagged by one row.
        """
        running, totals, previous = running or {}, totals or {}, previous or {}
        window = self.window(order_by)
        rows = self.rows
        if self.large:
            boundaries = self._cuts(order_by)
            sort_key = self._point(order_by)
            rows = with_bucket(rows, _SLICE, sort_key, boundaries)
        windowed = rows.selectExpr(
            "*",
            *(
                [f"bigint(row_number() OVER ({window})) AS {position}"]
                if position
                else []
            ),
            *(
                f"sum({sql}) OVER ({window} {SO_FAR}) AS {n}"
                for n, sql in running.items()
            ),
            *(
                f"sum({sql}) OVER ({window} {WHOLE_GROUP}) AS {n}"
                for n, sql in totals.items()
            ),
            *(f"lag({sql}) OVER ({window}) AS {n}" for n, sql in previous.items()),
            f"row_number() OVER ({window}) = 1 AS _opens_slice",
        )
        if self.large:
            running = {position: "1", **running} if position else running
            sliced = with_bucket(
                self._only_large(self.rows), _SLICE, sort_key, boundaries
            )
            carryover = self._carried(sliced, order_by, running, totals, previous)
            adjusted_exprs = {
                **{
                    n: f"coalesce({n} + _carried_{n}, {n}, _carried_{n})"
                    for n in running
                },
                **{n: f"coalesce(_carried_{n}, {n})" for n in totals},
                **{n: f"IF(_opens_slice, _carried_{n}, {n})" for n in previous},
            }
            join_condition = " AND ".join(
                f"{n} <=> _carried_{n}" for n in (*self.keys, _SLICE)
            )
            windowed = windowed.join(
                F.broadcast(carryover), F.expr(join_condition), "left"
            ).selectExpr(
                *(
                    f"{adjusted_exprs.get(name, name)} AS {name}"
                    for name in windowed.columns
                )
            )
        return windowed.drop("_opens_slice")

    def _only_large(self, rows: DataFrame) -> DataFrame:
        return rows.where(self.is_large)

    def _cuts(self, order_by: SortColumns) -> list[str]:
        """Return the slice boundaries of the skewed groups as JSON strings, in ascending order."""
        sample, sample_threshold = _sample_for_skew(
            self._only_large(self.rows), self.limit
        )
        rank_sql = (
            f"row_number() OVER ({_window_spec_sql(self.keys, order_by)}) AS rank"
        )
        boundaries = (
            sample.selectExpr(
                _group_hash_sql(self.keys),
                rank_sql,
                f"to_json({self._point(order_by)})",
            )
            .where(f"rank % {max(1, sample_threshold // _SLICES_AT_LIMIT)} = 0")
            .collect()
        )
        return [boundary for *_, boundary in sorted(boundaries)]

    def _point(self, order_by: SortColumns) -> str:
        """Build a SQL sort key struct of group hash and ``order_by``; null for non-skewed rows."""
        return f"IF({self.is_large}, struct({_group_hash_sql(self.keys)}, {_nulls_last_sql(order_by)}), NULL)"

    def _carried(
        self,
        sliced: DataFrame,
        order_by: SortColumns,
        running: Expressions,
        totals: Expressions,
        previous: Expressions,
    ) -> DataFrame:
        """Return each slice's running offsets, group totals and the preceding slice's last values."""
        sort_key = f"struct({_nulls_last_sql(order_by)})"
        slice_stats = sliced.groupBy(_SLICE, *self.keys).agg(
            *(
                F.expr(f"sum({sql}) AS {name}")
                for name, sql in {**running, **totals}.items()
            ),
            *(
                F.expr(f"max_by({sql}, {sort_key}) AS {name}")
                for name, sql in previous.items()
            ),
        )
        window = _window_spec_sql(self.keys, [_SLICE])
        return slice_stats.selectExpr(
            *(f"{name} AS _carried_{name}" for name in (*self.keys, _SLICE)),
            *(
                f"sum({name}) OVER ({window} {_BEFORE}) AS _carried_{name}"
                for name in running
            ),
            *(
                f"sum({name}) OVER ({window} {WHOLE_GROUP}) AS _carried_{name}"
                for name in totals
            ),
            *(f"lag({name}) OVER ({window}) AS _carried_{name}" for name in previous),
        )


def slice_skewed_groups(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> SlicedGroups:
    """Detect skewed groups that would overload a single task.

    Pass ``row_count``, even an approximate one, to avoid a count action.
    """
    row_count = rows.count() if row_count is None else row_count
    groups = SlicedGroups(
        rows, tuple(keys), _skew_threshold(rows.sparkSession, row_count)
    )
    if row_count <= groups.limit:
        return groups
    sample, sample_threshold = _sample_for_skew(rows, groups.limit)
    group_sizes = sample.groupBy(F.expr(_group_hash_sql(keys)), keys[0]).count()
    skewed_groups = sorted(
        group_sizes.where(f"count >= {sample_threshold}").collect(),
        key=lambda group: group[0],
    )
    hashes, first_key_values = (
        tuple(group[column] for group in skewed_groups) for column in (0, 1)
    )
    return replace(groups, large=hashes, leading=first_key_values)


def add_running_columns(
    rows: DataFrame, keys: Sequence[str], order_by: SortColumns, **columns
) -> DataFrame:
    """Slice skewed groups and add the window columns described in :meth:`SlicedGroups.scan`."""
    return slice_skewed_groups(rows, keys).scan(order_by, **columns).drop(_SLICE)


def look_up(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup_table`` with one row per key, handling key skew in ``rows``."""
    return slice_skewed_groups(rows, keys).look_up(lookup_table, how)


def with_bucket(
    rows: DataFrame, name: str, value_sql: str, boundaries: Sequence[str]
) -> DataFrame:
    """Add a bucket index: the number of ``boundaries`` <= ``value_sql``, or null for a null value.

    Boundaries are ascending, JSON-encoded values of the expression's type. The binary search is
    unrolled into one projection per step, each holding only the boundaries reachable at that step,
    so it runs as generated code.
    """
    bucketed = rows.selectExpr(
        "*", f"{value_sql} AS _value", "IF(_value IS NULL, NULL, 0) AS _node"
    )
    array_type = f"array<{bucketed.schema['_value'].dataType.simpleString()}>"
    for level in reversed(range(len(boundaries).bit_length())):
        level_boundaries = sql_text(
            f"[{','.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"
        )
        is_at_or_above = (
            f"get(from_json({level_boundaries}, '{array_type}'), _node) <= _value"
        )
        bucketed = bucketed.withColumn(
            "_node", F.expr(f"2 * _node + IF({is_at_or_above}, 1, 0)")
        )
    return bucketed.drop("_value").withColumnRenamed("_node", name)


def _skew_threshold(spark: SparkSession, row_count: int) -> int:
    """Return the row count above which a group is considered skewed.

    Slicing needs extra passes, so it is only worthwhile once a group reaches twice the average
    partition size or a twelfth of all rows.
    """
    num_partitions = get_shuffle_partitions(spark)
    default_threshold = max(
        _LEAST_LARGE_GROUP_ROWS, min(2 * row_count // num_partitions, row_count // 12)
    )
    return max(
        get_int_setting(spark, LARGE_GROUP_SETTING, default_threshold),
        row_count // _MAX_LARGE_GROUPS,
    )


def _sample_for_skew(rows: DataFrame, threshold: int) -> tuple[DataFrame, int]:
    """Return a bounded sample and the expected sample count of a group with ``threshold`` rows."""
    sample_threshold = min(_PROBES_AT_LIMIT, threshold)
    return rows.sample(sample_threshold / threshold, SEED), sample_threshold


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _nulls_last_sql(order_by: SortColumns) -> str:
    return ", ".join(f"{column} IS NULL, {column}" for column in order_by)


def _window_spec_sql(partition_by: Sequence[str], order_by: SortColumns) -> str:
    order_sql = ", ".join(f"{column} NULLS LAST" for column in order_by)
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_sql}"

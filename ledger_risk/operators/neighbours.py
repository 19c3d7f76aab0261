"""Nearest-neighbour search by Euclidean distance, without a cross join.

k-means clusters the accounts into cells, and the cells are packed into blocks of bounded size. Each
query account first searches its own cell, which gives an upper bound on the distance to its k-th
neighbour: the search radius (``reach``). The query is then routed once to each block with a cell
inside that radius, and the block's task prunes the other cells. A block's queries are salted across
partitions (``lane``), so neither a large cell nor a frequently queried one causes skew. Each task
holds one block in memory and streams its queries in batches. The same code path is used for every
input size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import NEIGHBOURS, SEED
from ledger_risk.operators.kernels import (
    Cells,
    find_candidate_blocks,
    assign_nearest_centre,
    search_partition,
)
from ledger_risk.operators.labels import sample_accounts
from ledger_risk.runtime import (
    get_int_setting,
    materialize,
    get_shuffle_partitions,
    create_literal_df,
)
from ledger_risk.schemas import BIGINT, INT, build_schema

BLOCK_ROWS_SETTING = "spark.ledger_risk.neighbourBlockRows"

# With 61 features, a block of this many accounts takes 64 MB.
_DEFAULT_BLOCK_ROWS = 131_072

# Limits the size of the centres and cell metadata, which are broadcast to every task.
_MAX_CELLS = 16_384

# Blocks are replicated to each of their partitions, and queries to each candidate block. Splitting
# both sides equally minimises the shuffle and ensures that no task receives all the accounts.
_PARTS_PER_SIDE = 4

_TRAINING_ROWS_PER_CELL = 64
_CALIBRATION_QUERIES = 400

_POINT_SCHEMA = "account_id string, fold int, features array<double>, cell int"
_HIT_SCHEMA = """
    account_id string, fold int, neighbour_id string, neighbour_fold int, distance double,
    effort double"""
_UNBOUNDED_RADIUS_SQL = "double('inf')"


def find_nearest_neighbours(
    accounts: DataFrame, k: int = NEIGHBOURS, recall: float | None = None
) -> DataFrame:
    """Find each account's k nearest neighbours: ``neighbour_rank``, ``neighbour_id``, ``distance``.

    ``accounts`` must have unique ids and a ``features`` array. Self-matches are excluded and ties
    are broken by id. The search is exact unless ``recall`` is given. In that case only cells within
    a fraction of the search radius are searched. The fraction is calibrated to achieve the target
    recall on an exact search of a few hundred accounts. This is far cheaper in high dimensions,
    where an exact search can prune few cells.
    """
    return keep_k_nearest(
        neighbours_by_fold(accounts.withColumn("fold", F.lit(0)), k, recall), k
    )


def neighbours_by_fold(
    accounts: DataFrame, k: int = NEIGHBOURS, recall: float | None = None
) -> DataFrame:
    """Find each account's k nearest neighbours in every fold, with ``fold`` and ``neighbour_fold``.

    The result can be reused for any subset of folds: filter to those folds, then apply
    :func:`keep_k_nearest`.
    """
    points = materialize(accounts.select("account_id", "fold", "features"))
    num_points, num_folds = points.selectExpr(
        "count(*)", "count(DISTINCT fold)"
    ).first()
    if num_points < 2:
        return points.sparkSession.createDataFrame([], _HIT_SCHEMA)
    return _CellIndex.build(points, num_points, num_folds, k).search(recall)


def keep_k_nearest(candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Rank each account's candidate neighbours and keep the ``k`` nearest."""
    nearest = _top_k_neighbours(candidates, k, "account_id")
    return nearest.select("account_id", "neighbour_rank", "neighbour_id", "distance")


@dataclass(frozen=True)
class _CellIndex:
    points: DataFrame
    members: DataFrame
    cells: Broadcast
    count: int
    folds: int
    k: int

    @classmethod
    def build(
        cls, points: DataFrame, num_points: int, num_folds: int, k: int
    ) -> _CellIndex:
        spark = points.sparkSession
        centres = spark.sparkContext.broadcast(_find_centres(points, num_points))
        clustered = materialize(
            points.mapInArrow(
                lambda batches: (
                    assign_nearest_centre(batch, centres.value) for batch in batches
                ),
                f"{_POINT_SCHEMA}, offset double",
            )
        )
        # Among a fold's accounts with identical features, only the first k + 1 can be neighbours.
        duplicate_rank = "row_number() OVER (PARTITION BY offset, fold, features ORDER BY account_id)"
        members = materialize(
            clustered.selectExpr("*", f"{duplicate_rank} AS copy").where(
                f"copy <= {k + 1}"
            )
        )
        radii = np.full(len(centres.value), -np.inf)
        sizes = np.zeros(len(centres.value), int)
        cell_stats = members.groupBy("cell").agg(F.count("*"), F.max("offset"))
        for cell, size, radius in cell_stats.collect():
            sizes[cell], radii[cell] = size, radius

        starts = sizes.cumsum() - sizes
        block_rows = min(
            _get_block_rows(points), math.ceil(num_points / _PARTS_PER_SIDE)
        )
        cell_ranges = zip(
            range(len(sizes)), starts.tolist(), sizes.tolist(), strict=True
        )
        layout = create_literal_df(
            spark, cell_ranges, build_schema(cell=INT, start=BIGINT, size=BIGINT)
        )
        members = members.join(F.broadcast(layout), "cell").selectExpr(
            f"int((start + pmod(xxhash64(account_id), size)) DIV {block_rows}) AS block",
            "cell AS neighbour_cell",
            "account_id AS neighbour_id",
            "fold AS neighbour_fold",
            "features AS neighbour_features",
        )
        cells = (
            centres.value,
            radii,
            starts // block_rows,
            (starts + sizes - 1) // block_rows,
        )
        return cls(
            clustered,
            members,
            spark.sparkContext.broadcast(cells),
            num_points,
            num_folds,
            k,
        )

    def search(self, recall: float | None) -> DataFrame:
        own_cell_queries = self.points.selectExpr(
            "*", f"{_UNBOUNDED_RADIUS_SQL} AS reach"
        )
        own_cell_hits = materialize(
            self._best(self._visit(own_cell_queries, effort=None))
        )
        search_radii = (
            own_cell_hits.groupBy("account_id")
            .agg(F.expr("count(*) AS found"), F.expr("max(distance) AS farthest"))
            .where(f"found = {self.k * self.folds}")
        )
        queries = self.points.join(search_radii, "account_id", "left").selectExpr(
            "*", f"coalesce(farthest, {_UNBOUNDED_RADIUS_SQL}) AS reach"
        )
        effort = 1.0
        if recall is not None:
            fraction = _CALIBRATION_QUERIES / self.count
            sample_hits = sample_accounts(own_cell_hits, fraction).union(
                self._visit(sample_accounts(queries, fraction), effort)
            )
            percentile_sql = f"percentile_disc({recall}) WITHIN GROUP (ORDER BY effort)"
            effort = (
                self._best(sample_hits)
                .selectExpr(f"coalesce({percentile_sql}, 1D)")
                .first()[0]
            )
        return self._best(own_cell_hits.union(self._visit(queries, effort)))

    def _best(self, hits: DataFrame) -> DataFrame:
        return _top_k_neighbours(hits, self.k, "account_id, neighbour_fold").drop(
            "neighbour_rank"
        )

    def _visit(self, queries: DataFrame, effort: float | None) -> DataFrame:
        """Search other cells within ``effort`` times a query's radius, or its own cell if None."""
        cells, k = self.cells, self.k
        routed = queries.select(
            "account_id", "fold", "features", "cell", "reach"
        ).mapInArrow(
            lambda batches: (
                find_candidate_blocks(b, Cells(*cells.value), effort) for b in batches
            ),
            f"{_POINT_SCHEMA}, reach double, blocks array<int>",
        )
        block_queries = materialize(routed).selectExpr(
            "* EXCEPT (blocks)", "explode(blocks) AS block"
        )
        return self._in_lanes(block_queries).mapInArrow(
            lambda batches: search_partition(batches, Cells(*cells.value), effort, k),
            _HIT_SCHEMA,
        )

    def _in_lanes(self, block_queries: DataFrame) -> DataFrame:
        """Repartition by ``lane`` so each partition holds a block's members, then its queries."""
        spark = block_queries.sparkSession
        query_counts = dict(block_queries.groupBy("block").count().collect())
        avg_rows = math.ceil(sum(query_counts.values()) / get_shuffle_partitions(spark))
        max_rows = min(_get_block_rows(block_queries), self.count)
        target_rows = min(
            max_rows, max(avg_rows, math.ceil(max_rows / _PARTS_PER_SIDE))
        )
        partitions_per_block = [
            math.ceil(count / target_rows) for count in query_counts.values()
        ]
        *partition_offsets, num_partitions = accumulate(partitions_per_block, initial=0)
        partition_ranges = zip(
            query_counts, partition_offsets, partitions_per_block, strict=True
        )
        layout = create_literal_df(
            spark, partition_ranges, build_schema(block=INT, first_lane=INT, lanes=INT)
        )
        replicated_members = self.members.join(F.broadcast(layout), "block").selectExpr(
            "* EXCEPT (block, first_lane, lanes)",
            "explode(sequence(first_lane, first_lane + lanes - 1)) AS lane",
            "false AS is_visitor",
        )
        salted_queries = block_queries.join(F.broadcast(layout), "block").selectExpr(
            "* EXCEPT (block, first_lane, lanes)",
            "first_lane + pmod(hash(account_id), lanes) AS lane",
            "true AS is_visitor",
        )
        return (
            replicated_members.unionByName(salted_queries, allowMissingColumns=True)
            .repartitionById(max(num_partitions, 1), "lane")
            .sortWithinPartitions("is_visitor", "cell")
        )


def _get_block_rows(df: DataFrame) -> int:
    return get_int_setting(df.sparkSession, BLOCK_ROWS_SETTING, _DEFAULT_BLOCK_ROWS)


def _find_centres(points: DataFrame, num_points: int) -> np.ndarray:
    """Fit cell centres with a few k-means iterations. Their quality affects only performance."""
    num_cells = min(2 + math.isqrt(num_points) // 2, _MAX_CELLS)
    training = (
        sample_accounts(points, num_cells * _TRAINING_ROWS_PER_CELL / num_points)
        .repartition(math.ceil(num_cells / _TRAINING_ROWS_PER_CELL), "account_id")
        .sortWithinPartitions("account_id")
        .select(array_to_vector(F.col("features")).alias("features"))
    )
    # The block solver fails if there are fewer distinct accounts than cells.
    model = KMeans(
        k=num_cells, initMode="random", maxIter=5, seed=SEED, solver="row"
    ).fit(training)
    return np.array(model.clusterCenters())


def _top_k_neighbours(hits: DataFrame, k: int, partition_by: str) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, neighbour_id)"
    return hits.selectExpr("*", f"{rank} AS neighbour_rank").where(
        f"neighbour_rank <= {k}"
    )

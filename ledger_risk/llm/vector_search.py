"""Maximum inner product search using multi-probe p-stable locality-sensitive hashing (LSH).

Adding one coordinate maps all vectors onto a sphere, which reduces the problem to nearest neighbour
search (Neyshabur and Srebro, 2015). Each hash table buckets a point by quantising several Gaussian
projections (Datar et al., 2004). A query probes its own bucket and then adjacent buckets, most
likely first (Lv et al., 2007). Candidates from all tables are merged and reranked by their exact
inner product.

Buckets are hash-partitioned into shards, and a query is routed only to the shards of the buckets it
probes. A vector is therefore shuffled once per table and a query at most once per probe, regardless
of index size. Skewed shards, with many vectors or many queries, are split into tiles of bounded
size, and each tile returns at most k rows per query.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import SEED
from ledger_risk.llm.batches import to_list_array, apply_arrow_udf, concat_ranges
from ledger_risk.llm.frames import materialize, expand_struct
from ledger_risk.operators.slicing import look_up
from ledger_risk.runtime import broadcast_if_small, delete_spools, self_cleaning

log = logging.getLogger(__name__)

DEFAULT_K = 20
DEFAULT_RECALL = 0.95
SHARD_ROWS = 65_536
CALIBRATION_QUERIES = 200

NUM_HASH_TABLES = 8
MAX_PROBES = 256

# Points lie on the unit sphere, so each projection has a standard deviation of 1.
_CELL_WIDTH = 3.0

# Candidate projection counts per table, from most to least selective.
_PROJECTION_COUNTS = (48, 40, 32, 28, 24, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4, 2)

# Holds the largest-norm vectors. Every query also searches it, so it always gets enough results.
_FALLBACK_SHARD = -1

# Candidate vectors scored per batch, small enough to fit in the CPU cache.
_RERANK_BATCH_SIZE = 512

_L2_NORM_SQL = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions and the probe sequence that a query follows in each table.

    Each row of ``probes`` is a mask of the cell boundaries to cross, ordered nearest first.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    probes: np.ndarray
    longest: float

    @classmethod
    def draw(
        cls, dimensions: int, num_projections: int, max_norm: float, seed: int
    ) -> HashTables:
        """Generate random hash tables for vectors with an L2 norm of at most ``max_norm``."""
        rng = np.random.default_rng(seed)
        shape = (NUM_HASH_TABLES, num_projections)
        directions = rng.standard_normal((*shape, dimensions + 1)) / _CELL_WIDTH
        strides = rng.integers(2**63, size=shape)
        return cls(
            directions,
            rng.random(shape),
            strides,
            build_probe_sequence(num_projections),
            max_norm,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key, with one row per hash table."""
        scaled = vectors / self.longest
        points = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        keys = np.empty((len(self.strides), len(points)), np.int64)
        for table, strides in enumerate(self.strides):
            cells = np.floor(points @ self.directions[table].T + self.shifts[table])
            keys[table] = cells.astype(np.int64) @ strides + table
        return keys

    def visits(self, query: np.ndarray) -> np.ndarray:
        """Return the query's bucket keys in probe order, with one row per hash table."""
        scaled = query / np.abs(query).max()
        projected = (
            self.directions[..., :-1] @ (scaled / np.linalg.norm(scaled)) + self.shifts
        )
        cells = np.floor(projected)
        base_keys = (cells.astype(np.int64) * self.strides).sum(axis=1) + np.arange(
            len(cells)
        )
        boundary_order = np.hstack([projected - cells, cells + 1 - projected]).argsort(
            axis=1
        )
        steps = np.take_along_axis(
            np.hstack([-self.strides, self.strides]), boundary_order, axis=1
        )
        return base_keys[:, None] + steps @ self.probes.T


@self_cleaning
def nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = DEFAULT_K,
    recall: float | None = DEFAULT_RECALL,
    shard_rows: int = SHARD_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding`` columns. The score is the double-precision
    inner product, ties are broken by the smaller id, and a query's own id is excluded. Each query
    gets ``k`` rows, or all other vectors if there are fewer.

    Every vector is indexed. The search uses the cheapest tables and probes that reach ``recall``
    against brute force on the ``CALIBRATION_QUERIES`` queries with the lowest id hashes. If
    ``recall`` is None, all queries use brute force.

    Rows are dropped if the id is null, or the vector is null, empty or zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest valid
    vector. Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    queries, vectors = materialize(_filter_valid_vectors(queries)), materialize(
        _filter_valid_vectors(vectors)
    )
    stats_exprs = [
        "count(*)",
        "coalesce(max(size(embedding)), 0)",
        f"max({_L2_NORM_SQL})",
    ]
    (num_queries, query_width, _), (num_vectors, width, max_norm) = (
        df.selectExpr(*stats_exprs).first() for df in (queries, vectors)
    )
    index = _Index(
        _drop_excess_duplicates(vectors, k), max(width, query_width), shard_rows, k
    )
    delete_spools(vectors)
    if recall is not None and num_queries and num_vectors:
        sample_df = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES)
        if tables := _calibrate_hash_tables(
            *index.true_pairs(materialize(sample_df)), max_norm, recall, seed
        ):
            return index.probe(queries, tables)
    return index.scan(queries)


def measure_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours in ``approx_df``, or 1 if ``exact_df`` is empty."""
    hits_df = approx_df.selectExpr("query_id", "vec_id", "1 AS hit")
    joined_df = exact_df.select("query_id", "vec_id").join(
        hits_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def build_probe_sequence(
    num_projections: int, max_probes: int = MAX_PROBES
) -> np.ndarray:
    """Return up to ``max_probes`` boundary sets with the lowest expected sum of squared distances.

    A query's j-th nearest and j-th farthest boundaries belong to the same projection, so no set
    contains both. The first set is empty and probes the query's own bucket.
    """
    ranks = np.arange(1, num_projections + 1)
    near_costs = (
        ranks * (ranks + 1) / (4 * (num_projections + 1) * (num_projections + 2))
    )
    costs = [*near_costs, *(1 - ranks / (num_projections + 1) + near_costs)[::-1]]
    probes, heap = [], [(0.0, ())]
    while heap and len(probes) < max_probes:
        _, crossed = heapq.heappop(heap)
        if not any(len(costs) - 1 - boundary in crossed for boundary in crossed):
            probes.append([boundary in crossed for boundary in range(len(costs))])
        next_boundary = crossed[-1] + 1 if crossed else 0
        if next_boundary < len(costs):
            for successor in {
                (*crossed, next_boundary),
                (*crossed[:-1], next_boundary),
            }:
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )
    return np.array(probes, np.int64)


@dataclass(frozen=True)
class _Index:
    vectors: DataFrame
    width: int
    shard_rows: int
    k: int

    def scan(self, queries: DataFrame) -> DataFrame:
        """Search by brute force: shard vectors by id and replicate each query to every shard."""
        num_shards = self._shards(1)
        entries_df = self.vectors.selectExpr(
            "*", f"pmod(xxhash64(vec_id), {num_shards}) AS shard"
        )
        probes_df = queries.selectExpr(
            "*", f"explode(sequence(0L, {num_shards - 1})) AS shard"
        )
        return self._search(probes_df, entries_df, None)

    def probe(self, queries: DataFrame, tables: HashTables) -> DataFrame:
        """Search the buckets that each query probes."""
        num_shards = self._shards(NUM_HASH_TABLES)
        width = self.width

        def compute_buckets(vectors: pa.Array) -> list[pa.Array]:
            buckets = tables.buckets(_to_matrix(vectors, width))
            return [to_list_array(buckets.T.ravel(), [NUM_HASH_TABLES] * len(vectors))]

        def compute_shards(vectors: pa.Array) -> list[list[np.ndarray]]:
            return [
                [
                    np.unique(tables.visits(query) % num_shards)
                    for query in _to_matrix(vectors, width)
                ]
            ]

        hashed_df = expand_struct(
            self.vectors,
            apply_arrow_udf(compute_buckets, "buckets array<long>", "embedding"),
        )
        routed_df = expand_struct(
            queries, apply_arrow_udf(compute_shards, "shards array<long>", "embedding")
        )
        fallback_df = self.vectors.orderBy(F.expr(_L2_NORM_SQL).desc(), "vec_id").limit(
            self.k + 1
        )
        entries_df = (
            materialize(hashed_df)
            .selectExpr("vec_id", "embedding", "explode(buckets) AS bucket")
            .selectExpr("*", f"pmod(bucket, {num_shards}) AS shard")
            .union(
                materialize(fallback_df).selectExpr("*", "0L", f"{_FALLBACK_SHARD}L")
            )
        )
        shard_expr = f"explode(array_append(shards, {_FALLBACK_SHARD}L)) AS shard"
        probes_df = materialize(routed_df).selectExpr("vec_id", "embedding", shard_expr)
        return self._search(probes_df, entries_df, tables)

    def true_pairs(
        self, sample_df: DataFrame
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Collect the vectors of a small query sample and of each query's exact neighbours."""
        pairs_df = self.scan(sample_df).join(
            sample_df.toDF("query_id", "query"), "query_id"
        )
        matches = (
            self.vectors.join(F.broadcast(pairs_df), "vec_id")
            .toArrow()
            .sort_by("query_id")
        )
        starts = np.unique(matches["query_id"].to_numpy(), return_index=True)[1]
        neighbours = np.split(_to_matrix(matches["embedding"], self.width), starts)[1:]
        return list(_to_matrix(matches["query"], self.width)[starts]), neighbours

    def _shards(self, entries_per_vector: int) -> int:
        return max(
            1, math.ceil(entries_per_vector * self.vectors.count() / self.shard_rows)
        )

    def _search(
        self, probes_df: DataFrame, entries_df: DataFrame, tables: HashTables | None
    ) -> DataFrame:
        """Search each shard, salting entries by ``part`` and queries by ``lane`` to limit skew."""
        width = self.width
        k = self.k
        tile_rows = 2 * self.shard_rows
        parts_df, lanes_df = (
            df.groupBy("shard").agg(
                F.expr(f"int(ceil(count(*) / {tile_rows})) AS {name}")
            )
            for df, name in ((entries_df, "parts"), (probes_df, "lanes"))
        )
        salt_counts_df = materialize(parts_df.join(lanes_df, "shard"))
        salt_counts_df = broadcast_if_small(salt_counts_df, salt_counts_df.count())
        salted_queries_df = look_up(
            probes_df, salt_counts_df, ["shard"], "inner"
        ).selectExpr(
            "vec_id AS query_id",
            "embedding AS query",
            "shard AS query_shard",
            "explode(sequence(0, parts - 1)) AS query_part",
            "pmod(hash(vec_id), lanes) AS query_lane",
        )
        salted_entries_df = look_up(
            entries_df, salt_counts_df, ["shard"], "inner"
        ).selectExpr(
            *entries_df.columns,
            "pmod(hash(vec_id), parts) AS part",
            "explode(sequence(0, lanes - 1)) AS lane",
        )
        hits_df = (
            salted_queries_df.groupBy("query_shard", "query_part", "query_lane")
            .cogroup(salted_entries_df.groupBy("shard", "part", "lane"))
            .applyInArrow(
                lambda left, right: _search_tile(left, right, width, k, tables),
                "query_id long, vec_id long, score double",
            )
        )
        # Multiple hash tables can return the same vector, always with the same score.
        rank = "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return (
            hits_df.selectExpr("query_id", rank, "vec_id", "score")
            .where(f"rank <= {k}")
            .distinct()
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(x) < double('inf')"
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where(f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite})")
        .where("exists(embedding, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.expr("min(embedding) AS embedding"))
    )


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per embedding; tie-breaking by id means no others can match."""
    row_number = "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
    return materialize(
        vectors.selectExpr("*", row_number).where(f"copy <= {k + 1}").drop("copy")
    )


def _calibrate_hash_tables(
    queries: list[np.ndarray],
    exact_neighbours: list[np.ndarray],
    max_norm: float,
    recall: float,
    seed: int,
) -> HashTables | None:
    """Return the most selective tables that reach ``recall``, with the fewest probes, or None."""
    for num_projections in _PROJECTION_COUNTS if queries else ():
        tables = HashTables.draw(len(queries[0]), num_projections, max_norm, seed)
        is_hit = [
            (
                tables.buckets(neighbours)[:, :, None] == tables.visits(query)[:, None]
            ).any(axis=0)
            for query, neighbours in zip(queries, exact_neighbours, strict=True)
        ]
        recall_curve = np.logical_or.accumulate(np.vstack(is_hit), axis=1).mean(axis=0)
        if recall_curve[-1] >= recall:
            num_probes = int(np.argmax(recall_curve >= recall)) + 1
            message = "%d projections and %d probes a table give a recall of %.3f on %d queries"
            log.info(
                message,
                num_projections,
                num_probes,
                recall_curve[num_probes - 1],
                len(queries),
            )
            return replace(tables, probes=tables.probes[:num_probes])
    return None


def _search_tile(
    queries: pa.Table, entries: pa.Table, width: int, k: int, tables: HashTables | None
) -> pa.Table:
    ids, first_indices, inverse = np.unique(
        entries["vec_id"], return_index=True, return_inverse=True
    )
    vectors = _to_matrix(entries["embedding"].take(first_indices), width)
    query_ids = queries["query_id"].to_numpy()
    query_vectors = _to_matrix(queries["query"], width)
    candidates = repeat(np.arange(len(ids)))
    if tables and len(ids) and entries["shard"][0].as_py() != _FALLBACK_SHARD:
        candidates = _iter_candidates(
            query_vectors, entries["bucket"].to_numpy(), inverse, tables
        )
    results = [(ids[:0], ids[:0], np.empty(0))]
    for query_id, query, indices in zip(
        query_ids, query_vectors, candidates, strict=False
    ):
        indices = indices[ids[indices] != query_id]
        scores = np.empty(len(indices))
        for start in range(0, len(indices), _RERANK_BATCH_SIZE):
            batch = slice(start, start + _RERANK_BATCH_SIZE)
            # Unlike a matrix product, einsum gives the same score regardless of row position.
            np.einsum(
                "ij,j->i",
                vectors.take(indices[batch], axis=0),
                query,
                out=scores[batch],
            )
        if len(indices) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            indices = indices[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.argsort(-scores, kind="stable")[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
        )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _iter_candidates(
    queries: np.ndarray,
    buckets: np.ndarray,
    row_indices: np.ndarray,
    tables: HashTables,
) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated row indices in the buckets that each query probes."""
    order = buckets.argsort()
    bucket_keys, starts, sizes = np.unique(
        buckets[order], return_index=True, return_counts=True
    )
    row_indices = row_indices[order].astype(np.int32)
    for query in queries:
        probe_keys = np.sort(tables.visits(query), axis=None)
        positions = np.searchsorted(bucket_keys, probe_keys) % len(bucket_keys)
        positions = positions[bucket_keys[positions] == probe_keys]
        candidates = np.sort(
            row_indices[concat_ranges(starts[positions], sizes[positions])]
        )
        yield candidates[np.diff(candidates, prepend=-1) != 0]


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), width))
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(embeddings)
    return matrix

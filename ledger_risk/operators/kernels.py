"""Vectorised executor-side kernels for nearest-neighbour search and connected components.

The module is pickled by value with each task, so executors do not need this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of distances a task holds in memory at once.
_WORKING_SET = 2**19

# Queries per chunk. Each chunk allocates about ten temporary arrays with one row per query.
_QUERIES_AT_ONCE = 512

# Members per chunk. Each chunk makes three copies of their features.
_MEMBERS_AT_ONCE = _WORKING_SET // _QUERIES_AT_ONCE

# Pairs per chunk of exact distance computation, which copies both feature vectors of each pair.
_PAIRS_AT_ONCE = 2048

# Arrow batches of edges buffered by a task: two million edges at the default batch size.
_BATCHES_OF_EDGES = 200

# Distances from a matrix product have rounding error. They are lowered by this tolerance, relative
# to the squared norms, and exact distances are then computed for the pairs that pass the filter.
_SLACK = 1e-11


class Cells(NamedTuple):
    """Each Voronoi cell's centre, radius (``-inf`` if empty), and first and last block."""

    centres: np.ndarray
    radii: np.ndarray
    first_blocks: np.ndarray
    last_blocks: np.ndarray


class _Block:
    """A block's members, sorted by id. Their features stay in the original Arrow buffers.

    ``groups`` holds (cell index, fold index, member indices) tuples, where the first two index into
    ``cells`` and ``folds``. Large cells are split into multiple groups.
    """

    def __init__(self, members: pa.Table):
        self._places = pc.sort_indices(members["neighbour_id"]).to_numpy().astype(int)
        self._chunks = [
            _to_matrix(chunk)
            for chunk in members["neighbour_features"].chunks
            if len(chunk)
        ]
        self.members = members.select(["neighbour_id", "neighbour_fold"]).take(
            self._places
        )
        (self.cells, self.cell_of), (self.folds, fold_idx) = (
            np.unique(members[name].to_numpy()[self._places], return_inverse=True)
            for name in ("neighbour_cell", "neighbour_fold")
        )
        group_ids = self.cell_of * len(self.folds) + fold_idx
        order = np.argsort(group_ids, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1)
        self.groups = [
            (
                self.cell_of[rows[0]],
                fold_idx[rows[0]],
                rows[start : start + _MEMBERS_AT_ONCE],
            )
            for rows in groups
            for start in range(0, len(rows), _MEMBERS_AT_ONCE)
        ]
        self.width = self._chunks[0].shape[1]

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Return a copy of the feature vectors for the members at indices ``rows``."""
        positions = self._places[rows]
        gathered = np.empty((len(rows), self.width))
        for chunk in self._chunks:
            in_chunk = (positions >= 0) & (positions < len(chunk))
            gathered[in_chunk] = chunk[positions[in_chunk]]
            positions -= len(chunk)
        return gathered


def assign_nearest_centre(batch: pa.RecordBatch, centres: np.ndarray) -> pa.RecordBatch:
    """Add each point's ``cell`` and its ``offset``, the distance from that cell's centre."""
    points = _to_matrix(batch["features"])
    cell_ids = np.concatenate(
        [
            sq_dists.argmin(axis=1)
            for _, sq_dists in _iter_distance_blocks(points, centres)
        ]
    )
    offsets = np.linalg.norm(points - centres[cell_ids], axis=1)
    assigned = batch.append_column("cell", pa.array(cell_ids, pa.int32()))
    return assigned.append_column("offset", pa.array(offsets))


def find_candidate_blocks(
    batch: pa.RecordBatch, cells: Cells, effort: float | None
) -> pa.RecordBatch:
    """Add ``blocks``, listing the blocks with a cell the query must probe at this ``effort``."""
    nonempty_cells = np.flatnonzero(cells.radii >= 0)
    block_ids = np.arange(cells.last_blocks.max() + 1)
    cell_starts = np.searchsorted(cells.last_blocks[nonempty_cells], block_ids)
    cell_ends = np.searchsorted(cells.first_blocks[nonempty_cells], block_ids, "right")
    chunk_size = max(1, _WORKING_SET // (len(nonempty_cells) + len(block_ids)))
    candidate_ids = []
    counts = []
    for start in range(0, len(batch), chunk_size):
        should_probe = np.isfinite(
            _compute_cell_efforts(
                batch.slice(start, chunk_size), cells, nonempty_cells, effort
            )
        )
        prefix_counts = np.pad(should_probe.cumsum(axis=1), ((0, 0), (1, 0)))
        is_candidate = prefix_counts[:, cell_ends] > prefix_counts[:, cell_starts]
        candidate_ids.append(np.nonzero(is_candidate)[1])
        counts.append(is_candidate.sum(axis=1))
    offsets = pa.array(np.concatenate([[0], *counts]).cumsum(), pa.int32())
    candidate_blocks = pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(candidate_ids), pa.int32())
    )
    return batch.append_column("blocks", candidate_blocks)


def search_partition(
    batches: Iterator[pa.RecordBatch], cells: Cells, effort: float | None, k: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition that holds a block's members followed by query rows (``is_visitor``).

    Only the members are buffered. Queries are streamed one batch at a time.
    """
    members = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        query_start = batch["is_visitor"].false_count
        if query_start:
            members.append(table[:query_start])
        if members and query_start < len(table):
            queries = table[query_start:]
            block = pa.concat_tables(members)
            yield from search_block(queries, block, cells, effort, k).to_batches()


def search_block(
    queries: pa.Table, members: pa.Table, cells: Cells, effort: float | None, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest members per fold within the cells it must probe.

    Ties resolve to the smaller id. A hit's ``effort`` is the minimum at which its cell is probed.
    Neither table's features are copied in full, and queries are chunked to fit the working set.
    """
    hits = [_build_hits_table(queries[:0], members[:0], np.empty(0), np.empty(0))]
    if len(queries) and len(members):
        block = _Block(members)
        chunk_size = max(1, _WORKING_SET // (len(block.cells) + block.width))
        for start in range(0, len(queries), chunk_size):
            hits.append(
                _search_cells(queries.slice(start, chunk_size), block, cells, effort, k)
            )
    return pa.concat_tables(hits[1:] or hits)


def lowest_connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` with the lowest node in its connected component, given edges ``(a, b)``.

    Components are computed independently for each buffered group of batches.
    """
    while edge_batches := list(islice(batches, _BATCHES_OF_EDGES)):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in edge_batches]
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "lowest": nodes[roots]})


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on edges ``(a, b)``. ``roots`` maps each node to the lowest in its set."""
    while ((a := roots[a]) != (b := roots[b])).any():
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_cell_efforts(
    queries: pa.RecordBatch | pa.Table,
    cells: Cells,
    cell_ids: np.ndarray,
    effort: float | None,
) -> np.ndarray:
    """Return query-to-cell distance lower bounds as a fraction of ``reach``, the search radius.

    A cell's members lie within its bounding ball, and beyond the hyperplane separating it from the
    query's own cell. If ``effort`` is None, only the query's own cell is probed; otherwise only the
    other cells are considered. Pruned cells get infinity.
    """
    efforts = np.empty((len(queries), len(cell_ids)))
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        chunk = queries.slice(start, _QUERIES_AT_ONCE)
        efforts[start : start + len(chunk)] = _compute_cell_efforts_batch(
            chunk, cells, cell_ids, effort
        )
    return efforts


def _compute_cell_efforts_batch(
    queries: pa.RecordBatch | pa.Table,
    cells: Cells,
    cell_ids: np.ndarray,
    effort: float | None,
) -> np.ndarray:
    query_cells = queries["cell"].to_numpy()
    search_radii = queries["reach"].to_numpy()[:, None]
    is_own_cell = query_cells[:, None] == cell_ids
    if effort is None:
        return np.where(is_own_cell, 0, np.inf)
    points = _to_matrix(queries["features"])
    centres = cells.centres
    tiny = np.finfo(float).tiny
    # Bound how far rounding error can put a cell's members on the wrong side of the hyperplane.
    max_norms = np.linalg.norm(centres, axis=1) + np.maximum(cells.radii, 0)
    error_bound = (
        8 * _SLACK * (max_norms[cell_ids] ** 2 + max_norms[query_cells, None] ** 2)
    )
    sq_dists, centre_sq_dists = (
        np.vstack(
            [block for _, block in _iter_distance_blocks(origins, centres[cell_ids])]
        )
        for origins in (points, centres[query_cells])
    )
    margins = (
        sq_dists
        - ((points - centres[query_cells]) ** 2).sum(axis=1, keepdims=True)
        - error_bound
    )
    ball_dists = np.sqrt(np.maximum(sq_dists, 0)) - cells.radii[cell_ids]
    lower_bounds = np.maximum(
        np.maximum(margins, 0) / (2 * np.sqrt(centre_sq_dists + error_bound + tiny)),
        ball_dists,
    )
    min_efforts = np.minimum(lower_bounds, search_radii) / np.maximum(
        search_radii, tiny
    )
    return np.where(
        (lower_bounds <= search_radii) & (min_efforts <= effort) & ~is_own_cell,
        min_efforts,
        np.inf,
    )


def _search_cells(
    queries: pa.Table, block: _Block, cells: Cells, effort: float | None, k: int
) -> pa.Table:
    """Search a block for a chunk of queries, shrinking the search radius as hits are found."""
    points = _to_matrix(queries["features"])
    search_radii = queries["reach"].to_numpy()
    efforts = _compute_cell_efforts(queries, cells, block.cells, effort)
    member_ids = block.members["neighbour_id"]
    self_idx = pc.index_in(queries["account_id"], member_ids).fill_null(-1).to_numpy()
    distances = np.full((len(block.folds), len(points), k), np.inf)
    nearest = np.zeros(distances.shape, int)
    for cell, fold, member_rows in block.groups:
        query_rows = np.flatnonzero(np.isfinite(efforts[:, cell]))
        if not len(query_rows):
            continue
        member_points = block.features(member_rows)
        for row_slice, sq_dists in _iter_distance_blocks(
            points[query_rows], member_points
        ):
            chunk_rows = query_rows[row_slice]
            max_dists = np.minimum(
                search_radii[chunk_rows], distances[fold, chunk_rows, -1]
            )
            for i, j in _iter_candidate_pairs(
                sq_dists, max_dists, points[chunk_rows], member_points, k + 1
            ):
                is_not_self = member_rows[j] != self_idx[chunk_rows[i]]
                i, j = chunk_rows[i[is_not_self]], j[is_not_self]
                exact_dists = np.linalg.norm(points[i] - member_points[j], axis=1)
                _keep_nearest(
                    nearest[fold], distances[fold], i, member_rows[j], exact_dists
                )
    is_hit = np.isfinite(distances)
    query_idx = np.nonzero(is_hit)[1]
    member_idx = nearest[is_hit]
    hit_queries = queries.select(["account_id", "fold"]).take(query_idx)
    hit_members = block.members.take(member_idx)
    return _build_hits_table(
        hit_queries,
        hit_members,
        distances[is_hit],
        efforts[query_idx, block.cell_of[member_idx]],
    )


def _build_hits_table(
    queries: pa.Table, members: pa.Table, distances: np.ndarray, efforts: np.ndarray
) -> pa.Table:
    columns = {name: queries[name] for name in ("account_id", "fold")}
    columns |= {name: members[name] for name in ("neighbour_id", "neighbour_fold")}
    return pa.table(columns | {"distance": distances, "effort": efforts})


def _keep_nearest(
    nearest: np.ndarray,
    distances: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    measured: np.ndarray,
) -> None:
    """Merge candidates ``j`` into the sorted top-k neighbours of queries ``i``, in place."""
    rows, k = np.unique(i), nearest.shape[1]
    i = np.concatenate([i, np.repeat(rows, k)])
    j = np.append(j, nearest[rows])
    measured = np.append(measured, distances[rows])
    order = np.lexsort((j, measured, i))
    top_k = order[np.searchsorted(i[order], rows)[:, None] + np.arange(k)]
    nearest[rows], distances[rows] = j[top_k], measured[top_k]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _iter_distance_blocks(
    a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield tight lower bounds on squared distances from each chunk of ``a`` to all of ``b``."""

    def compute_sq_norm_bounds(points: np.ndarray) -> np.ndarray:
        return (1 - _SLACK) * (points * points).sum(axis=1)

    left = np.column_stack([-2 * a, compute_sq_norm_bounds(a), np.ones(len(a))])
    right = np.column_stack([b, np.ones(len(b)), compute_sq_norm_bounds(b)]).T
    chunk_size = max(1, min(_WORKING_SET // len(b), _QUERIES_AT_ONCE))
    for start in range(0, len(a), chunk_size):
        yield slice(start, start + chunk_size), left[start : start + chunk_size] @ right


def _iter_candidate_pairs(
    sq_dists: np.ndarray,
    search_radii: np.ndarray,
    points: np.ndarray,
    member_points: np.ndarray,
    num_neighbours: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of pairs that may be in range and among a point's ``num_neighbours`` nearest.

    For near-duplicate points this is every pair, as the matrix product is too imprecise to rank
    them.
    """
    is_candidate = sq_dists <= search_radii[:, None] ** 2
    rows_to_prune = np.flatnonzero(
        np.count_nonzero(is_candidate, axis=1) > num_neighbours
    )
    if len(rows_to_prune):
        approx_nearest = np.argpartition(
            sq_dists[rows_to_prune], num_neighbours, axis=1
        )[:, :num_neighbours]
        upper_bounds = (
            ((points[rows_to_prune, None] - member_points[approx_nearest]) ** 2)
            .sum(axis=2)
            .max(axis=1)
        )
        is_candidate[rows_to_prune] &= sq_dists[rows_to_prune] <= upper_bounds[:, None]
    pairs = np.flatnonzero(is_candidate)
    for start in range(0, len(pairs), _PAIRS_AT_ONCE):
        yield np.divmod(pairs[start : start + _PAIRS_AT_ONCE], len(member_points))

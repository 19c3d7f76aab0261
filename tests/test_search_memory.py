"""Tests that Python tasks use bounded memory during nearest-neighbour search."""

import tracemalloc
from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ledger_risk.models.families import BalancedBoosted, Boosted, Forest
from ledger_risk.operators import kernels
from ledger_risk.plans import detection, preparation, training
from ledger_risk.runtime import session_settings
from tests.support import write_data_folder

SPLITS = ["train"] * 480 + ["val"] * 30 + ["test"] * 15
MINORITY, BATCH_ROWS = 160, 7

GRIDS = {
    "forest": [Forest(trees=2, depth=2)],
    "boosted": [Boosted(trees=1, depth=1)],
    "balanced": [BalancedBoosted(trees=1, max_leaves=2)],
}


@pytest.fixture(scope="module")
def month_dir(tmp_path_factory):
    """Write synthetic accounts with one payment each. Every third account is a fraudster."""
    amounts = np.random.default_rng(11).uniform(1, 900, (len(SPLITS), 9)).tolist()
    accounts = [(i, f"C{i}", split) for i, split in enumerate(SPLITS)]
    return write_data_folder(
        tmp_path_factory.mktemp("month"),
        bank_txns=[
            (
                i,
                split,
                name,
                i,
                "PAYMENT",
                "M1",
                amounts[i][0],
                1000.0,
                1000 - amounts[i][0],
                0,
            )
            for i, name, split in accounts
        ],
        supplied_summaries=[
            (name, split, 1, *amounts[i], 1, 1) for i, name, split in accounts
        ],
        account_labels=[
            (name, split, i, int(i % 3 == 0))
            for i, name, split in accounts
            if split != "test"
        ],
        account_roster=[
            (i, name, None) for i, name, split in accounts if split == "test"
        ],
    )


@contextmanager
def holding_few_accounts(spark, folder):
    """Assert each search holds at most one batch of queries and a third of the minority class."""
    log_path = folder / "held.txt"
    search_cells = kernels._search_cells

    def search_cells_spy(queries, block, *args):
        with log_path.open("a") as log_file:
            log_file.write(f"{len(queries)} {len(block.members)}\n")
        return search_cells(queries, block, *args)

    with (
        patch.object(kernels, "_search_cells", search_cells_spy),
        session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS}
        ),
    ):
        yield
    max_queries, max_members = np.loadtxt(log_path).max(axis=0)
    assert max_queries <= BATCH_ROWS
    assert max_members <= MINORITY / 3


def measure_cell_search_peak_memory(points, visitors, folds):
    """Query the first `visitors` points against all, assert exact results and return peak bytes."""
    indices = np.arange(len(points))
    centre = points.mean(axis=0, keepdims=True)
    vectors = pa.ListArray.from_arrays(
        np.arange(0, points.size + 1, points.shape[1]), points.ravel()
    )
    ids = [f"C{i:05}" for i in indices]
    batch = pa.record_batch({"id": ids, "fold": indices % folds, "features": vectors})
    assigned = pa.Table.from_batches([kernels.assign_nearest_centre(batch, centre)])
    members = assigned.rename_columns(
        [f"neighbour_{name}" for name in assigned.column_names]
    )
    queries = assigned[:visitors].rename_columns(
        ["account_id", *assigned.column_names[1:]]
    )
    queries = queries.append_column("reach", pa.array(np.full(visitors, np.inf)))
    cells = kernels.Cells(
        centre, np.full(1, np.inf), np.zeros(1, int), np.zeros(1, int)
    )

    tracemalloc.start()
    try:
        hits = kernels.search_block(queries, members, cells, None, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    neighbour_ids = hits["neighbour_id"].to_numpy().reshape(folds, visitors, 5)
    for i in range(visitors):
        order = np.linalg.norm(points - points[i], axis=1).argsort(kind="stable")
        for fold in range(folds):
            expected = order[(order % folds == fold) & (order != i)][:5]
            assert neighbour_ids[fold, i].tolist() == [ids[j] for j in expected]
    return peak_bytes


def test_near_duplicate_search_is_exact_with_bounded_memory():
    rng = np.random.default_rng(12)
    points = rng.normal(size=61) + 1e-7 * rng.normal(size=(1500, 61))
    assert measure_cell_search_peak_memory(points, visitors=500, folds=3) < 20 * 2**20


def test_large_cell_is_searched_without_copying():
    points = np.random.default_rng(13).integers(2, size=(60_000, 61)).astype(float)
    assert (
        measure_cell_search_peak_memory(points, visitors=20, folds=1)
        < points.nbytes / 3
    )


def test_store_tuned_models_bounds_rows_in_memory(spark, month_dir, tmp_path):
    with holding_few_accounts(spark, tmp_path):
        scores_df = training.store_tuned_models(spark, month_dir, grids=GRIDS)
        assert scores_df.where("score BETWEEN 0 AND 1").count() == 3 * 45


def test_detect_accounts_bounds_rows_in_memory(spark, month_dir, tmp_path):
    with holding_few_accounts(spark, tmp_path):
        flags_df = detection.detect_accounts(spark, month_dir, grids=GRIDS)
        assert flags_df.where("scored").count() == 15


def test_minority_neighbours_bounds_rows_in_memory(spark, month_dir, tmp_path):
    with holding_few_accounts(spark, tmp_path):
        assert preparation.minority_neighbours(spark, month_dir).count() == 5 * MINORITY


def test_train_ensemble_bounds_rows_in_memory(spark, month_dir, tmp_path):
    with holding_few_accounts(spark, tmp_path):
        scores_df = training.train_ensemble(spark, month_dir, grids=GRIDS)
        assert scores_df.where("score BETWEEN 0 AND 1").count() == 30


def test_training_on_near_duplicate_fraudsters_bounds_pairs_per_batch(spark, tmp_path):
    # Synthetic accounts: every third is a fraudster, and fraudsters differ by less than a cent.
    rng = np.random.default_rng(14)
    splits = ["train"] * 4800 + ["val"] * 30
    amounts = rng.uniform(1, 90_000, (len(splits), 9))
    amounts[::3] = amounts[0] + rng.uniform(0, 0.01, amounts[::3].shape)
    accounts = [(i, f"C{i}", split) for i, split in enumerate(splits)]
    data_dir = write_data_folder(
        tmp_path / "month",
        supplied_summaries=[
            (name, split, 1, *amounts[i], 1, 1) for i, name, split in accounts
        ],
        account_labels=[
            (name, split, i, int(i % 3 == 0)) for i, name, split in accounts
        ],
    )
    log_path = tmp_path / "pairs.txt"
    keep_nearest = kernels._keep_nearest

    def keep_nearest_spy(nearest, distances, i, j, pair_distances):
        with log_path.open("a") as log_file:
            log_file.write(f"{len(pair_distances)}\n")
        keep_nearest(nearest, distances, i, j, pair_distances)

    with patch.object(kernels, "_keep_nearest", keep_nearest_spy):
        scores_df = training.train_ensemble(spark, data_dir, grids=GRIDS)
        assert scores_df.where("score BETWEEN 0 AND 1").count() == 30
    assert np.loadtxt(log_path).max() <= 2048

"""Tests for nearest-neighbour search against brute force, and for SMOTE oversampling."""

import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ledger_risk.operators import kernels
from ledger_risk.operators.neighbours import (
    BLOCK_ROWS_SETTING,
    find_nearest_neighbours,
    keep_k_nearest,
    neighbours_by_fold,
)
from ledger_risk.operators.oversampling import smote
from ledger_risk.plans import preparation, preparation_sql
from ledger_risk.runtime import session_settings
from tests.support import assert_same_rows, collect_records, run_sql, table

ACCOUNTS_SCHEMA = "account_id string, fraudster int, features array<double>"


def accounts(spark, points, minority=None):
    minority = len(points) if minority is None else minority
    rows = [(f"C{i}", int(i < minority), list(point)) for i, point in enumerate(points)]
    return table(spark, ACCOUNTS_SCHEMA, rows)


def brute_force_knn(points, k=5):
    neighbours = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1).tolist()
        candidates = sorted((d, f"C{j}") for j, d in enumerate(distances) if j != i)
        neighbours += [
            {
                "account_id": f"C{i}",
                "neighbour_rank": rank,
                "neighbour_id": other_id,
                "distance": d,
            }
            for rank, (d, other_id) in enumerate(candidates[:k], 1)
        ]
    return neighbours


def make_point_sets():
    rng = np.random.default_rng(5)
    clusters = (
        rng.normal(size=(300, 8))
        + 6 * rng.normal(size=(6, 8))[rng.integers(6, size=300)]
    )
    return {
        "clusters": clusters,
        "a third are copies": np.vstack(
            [clusters[:200], np.tile(clusters[0], (100, 1))]
        ),
        "ties on a grid": rng.integers(4, size=(200, 3)).astype(float),
        "far from the origin": 1e6 + 1e-2 * rng.normal(size=(150, 4)),
        "outliers": np.vstack([clusters[:100], 1e5 * rng.normal(size=(3, 8))]),
        "all equal": np.zeros((60, 2)),
        "fewer than k": clusters[:3],
        "two equal": clusters[[0, 0]],
        "one": clusters[:1],
    }


@pytest.mark.parametrize("name", make_point_sets())
def test_cell_search_matches_brute_force(spark, name):
    points = make_point_sets()[name]
    with session_settings(spark, {BLOCK_ROWS_SETTING: 40}):
        actual = collect_records(find_nearest_neighbours(accounts(spark, points)))
    assert_same_rows(actual, brute_force_knn(points))


def test_search_block_peak_memory_is_below_block_size():
    rng = np.random.default_rng(8)
    centres = 6 * rng.normal(size=(150, 61))
    points = centres[rng.integers(150, size=80_000)] + rng.normal(size=(80_000, 61))
    vectors = pa.ListArray.from_arrays(
        np.arange(0, points.size + 1, 61), points.ravel()
    )
    ids = [f"C{i}" for i in range(len(points))]
    folds = np.zeros(len(points), np.int32)
    batches = pa.table({"id": ids, "fold": folds, "features": vectors}).to_batches(7000)
    assigned = pa.Table.from_batches(
        kernels.assign_nearest_centre(batch, centres) for batch in batches
    )
    members = assigned.rename_columns(
        [f"neighbour_{name}" for name in assigned.column_names]
    )
    queries = assigned[:16_000].rename_columns(
        ["account_id", *assigned.column_names[1:]]
    )
    queries = queries.append_column("reach", pa.array(np.full(len(queries), 15.0)))
    cells = kernels.Cells(
        centres, np.full(150, 15.0), np.zeros(150, int), np.zeros(150, int)
    )
    arrow_bytes = [pa.total_allocated_bytes()]
    keep_nearest = kernels._keep_nearest

    def keep_nearest_spy(*args):
        arrow_bytes.append(pa.total_allocated_bytes())
        keep_nearest(*args)

    tracemalloc.start()
    try:
        with patch.object(kernels, "_keep_nearest", keep_nearest_spy):
            hits = kernels.search_block(queries, members, cells, None, 5)
            assert not len(kernels.search_block(queries, members, cells, 1.0, 5))
        _, numpy_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert numpy_bytes + max(arrow_bytes) - arrow_bytes[0] < points.nbytes
    assert len(hits) == 5 * len(queries)
    for i in (0, 7000, 15_999):
        expected = np.linalg.norm(points - points[i], axis=1).argsort()[1:6]
        assert hits["neighbour_id"][5 * i : 5 * i + 5].to_pylist() == [
            ids[j] for j in expected
        ]


def test_approximate_search_recall_is_at_least_90_percent(spark, sample_dir):
    exact = run_sql(preparation_sql.MINORITY_NEIGHBOURS, sample_dir)
    kth_dist = {
        row["account_id"]: row["distance"]
        for row in exact
        if row["neighbour_rank"] == 5
    }
    actual = collect_records(preparation.approx_minority_neighbours(spark, sample_dir))

    assert Counter(row["account_id"] for row in actual) == dict.fromkeys(kth_dist, 5)
    assert len({(row["account_id"], row["neighbour_id"]) for row in actual}) == len(
        actual
    )
    assert (
        np.mean(
            [row["distance"] <= kth_dist[row["account_id"]] + 1e-9 for row in actual]
        )
        >= 0.9
    )


def test_neighbours_by_fold_is_exact_for_each_held_out_fold(spark):
    points = make_point_sets()["a third are copies"]
    folds_df = accounts(spark, points).selectExpr(
        "*", "int(substr(account_id, 2)) % 3 AS fold"
    )
    neighbours_df = neighbours_by_fold(folds_df).checkpoint()
    for fold in range(3):
        masked = np.where((np.arange(len(points)) % 3 == fold)[:, None], 1e6, points)
        expected = [
            row
            for row in brute_force_knn(masked)
            if int(row["account_id"][1:]) % 3 != fold
        ]
        train_pairs_df = neighbours_df.where(f"{fold} NOT IN (fold, neighbour_fold)")
        assert_same_rows(collect_records(keep_k_nearest(train_pairs_df)), expected)


def test_target_recall_applies_to_small_inputs(spark):
    points = np.random.default_rng(4).normal(size=(300, 12))
    exact = {
        (row["account_id"], row["neighbour_id"]) for row in brute_force_knn(points)
    }
    actual = find_nearest_neighbours(accounts(spark, points), recall=0.8).collect()
    recall = np.mean([(row.account_id, row.neighbour_id) in exact for row in actual])
    assert recall == pytest.approx(0.8, 0.01)


def test_smote_balances_classes_by_interpolating_between_neighbours(spark):
    points = np.random.default_rng(6).normal(size=(700, 3))
    rows = collect_records(smote(accounts(spark, points, minority=12)))
    originals = {
        row["account_id"]: np.array(row["features"])
        for row in rows
        if not row["synthetic"]
    }
    synthetic = [row for row in rows if row["synthetic"]]
    knn_pairs = {
        (row["account_id"], row["neighbour_id"]) for row in brute_force_knn(points[:12])
    }

    assert Counter(row["fraudster"] for row in rows) == {0: 688, 1: 688}
    assert all((originals[f"C{i}"] == point).all() for i, point in enumerate(points))
    assert {(row["base_id"], row["neighbour_id"]) for row in synthetic} == knn_pairs
    assert set(Counter(row["base_id"] for row in synthetic).values()) == {56, 57}
    assert np.histogram([row["gap"] for row in synthetic], 4, (0, 1))[
        0
    ] == pytest.approx(169, rel=0.2)
    for row in synthetic:
        base = originals[row["base_id"]]
        neighbour = originals[row["neighbour_id"]]
        assert row["features"] == pytest.approx(base + row["gap"] * (neighbour - base))


def test_smote_depends_on_seed_but_not_on_partitioning(spark, as_if_huge):
    train_df = accounts(
        spark, np.random.default_rng(7).normal(size=(60, 3)), minority=45
    )
    rows = collect_records(smote(train_df))
    assert {row["fraudster"] for row in rows if row["synthetic"]} == {0}
    assert_same_rows(collect_records(smote(train_df.repartition(5, "features"))), rows)
    other_gaps = {row["gap"] for row in collect_records(smote(train_df, seed=1))}
    assert other_gaps & {row["gap"] for row in rows} == {None}


@pytest.mark.parametrize(
    "minority, expected_rows", [(0, 10), (1, 10), (2, 16), (5, 10)]
)
def test_smote_handles_tiny_minority_and_balanced_classes(
    spark, minority, expected_rows
):
    assert smote(accounts(spark, np.eye(10), minority)).count() == expected_rows

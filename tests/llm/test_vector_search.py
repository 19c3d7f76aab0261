"""Tests for multi-probe LSH search against exact inner-product search."""

import math
from itertools import groupby

import numpy as np
import pytest

from ledger_risk.llm.queries import similar_embeddings
from ledger_risk.llm.vector_search import (
    HashTables,
    measure_recall,
    nearest_vectors,
    build_probe_sequence,
)
from tests.llm.support import read_parquet_rows, add_conflicting_columns
from tests.support import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    rows_by_query = {
        query_id: list(rows)
        for query_id, rows in groupby(sorted(results), lambda row: row.query_id)
    }
    assert sorted(rows_by_query) == sorted(query_ids)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = {
            n: float(np.dot(vectors[query_id], v))
            for n, v in vectors.items()
            if n != query_id
        }
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert all(
            row.score == pytest.approx(scores[row.vec_id], 1e-12) for row in rows
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows}
            & {*sorted(scores, key=lambda n: -scores[n])[:k]}
        )
    return hits / (k * len(rows_by_query))


def test_similar_embeddings_meets_recall_target(spark, sample_dir):
    vectors = {
        r["vec_id"]: np.array(r["embedding"])
        for r in read_parquet_rows(sample_dir, "embeddings")
    }
    results = similar_embeddings(spark, sample_dir).collect()
    assert (
        validate_and_compute_recall(
            results, vectors, [n for n in vectors if n % 20 == 0], 20
        )
        >= 0.9
    )


def test_handles_varying_norms_and_many_duplicates_across_shards(spark):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((1500, 16)) * rng.lognormal(0, 0.5, (1500, 1))
    points[::3] = 2 * points[0]
    points[1::3] = points[1] + 1e-4 * rng.standard_normal((500, 16))
    vectors = table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    queries = vectors.where("vec_id % 2 = 0")
    approx_df, exact_df = (
        nearest_vectors(queries, vectors, 10, target_recall, shard_rows=250)
        for target_recall in (0.95, None)
    )
    vectors_by_id = dict(enumerate(points))
    query_ids = range(0, 1500, 2)
    assert (
        validate_and_compute_recall(exact_df.collect(), vectors_by_id, query_ids, 10)
        == 1
    )
    recall = validate_and_compute_recall(
        approx_df.collect(), vectors_by_id, query_ids, 10
    )
    assert 0.9 <= recall < 1
    assert measure_recall(approx_df, exact_df) == pytest.approx(recall)


def test_handles_edge_case_rows(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (1, None), (2, [2, 5]), (3, [2]), (4, [-1, 0, 7])]
    rows += [(None, [9, 9]), (5, None), (6, []), (7, [0, 0]), (8, [1, None])]
    rows += [(9, [1, math.nan]), (10, [math.inf, 1])]
    vectors = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "score", "query_id"
    )
    results = nearest_vectors(
        vectors.where("vec_id NOT IN (2, 3, 4)"), vectors
    ).collect()
    assert sorted(map(tuple, results)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_vector_df = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    for queries, vectors in [
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ]:
        assert nearest_vectors(queries, vectors).isEmpty()


def test_probes_are_exhaustive_and_perturb_each_projection_at_most_once():
    probes = build_probe_sequence(3)
    assert len({tuple(probe) for probe in probes}) == len(probes) == 3**3
    assert probes[:2].tolist() == [[0, 0, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0]]
    assert not (probes & probes[:, ::-1]).any()


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(9)
    hash_tables, hits = HashTables.draw(32, 12, 1.0, seed=1), 0
    for query in rng.standard_normal((50, 32)):
        neighbours = query + 0.6 * rng.standard_normal((40, 32))
        buckets = hash_tables.buckets(
            neighbours / np.linalg.norm(neighbours, axis=1, keepdims=True)
        )
        hits += (buckets[:, :, None] == hash_tables.visits(query)[:, None]).sum(
            axis=(0, 1)
        )
    hit_rates = [hits[start : 4 * start + 1].mean() for start in (0, 1, 5, 21, 85)]
    assert hit_rates == sorted(hit_rates, reverse=True)

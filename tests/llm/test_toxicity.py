"""Tests for the toxicity model: held-out accuracy and learning pairwise term interactions."""

import math
import os
import random
import zlib
from itertools import combinations, product

import numpy as np
import pytest

from ledger_risk.llm.queries import toxicity_scores
from ledger_risk.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    learn_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import f1_at_threshold, collect_records, reference_roc_auc, table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_accuracy(spark):
    # Use sf0.1 because the smaller samples hold out only a few toxic documents.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(data_dir, "labels")
    }
    results = toxicity_scores(spark, data_dir).collect()
    assert len(results) == len(read_parquet_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in results
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in results
    )
    held_out = [
        (r.score, labels[r.doc_id])
        for r in results
        if r.held_out and r.doc_id in labels
    ]
    assert reference_roc_auc(*zip(*held_out, strict=True)) >= 0.95
    assert f1_at_threshold(0.5, *zip(*held_out, strict=True)) >= 0.85


def test_learns_term_interactions_when_no_single_term_is_predictive(spark):
    # Synthetic insults and groups. Each insult is toxic with one group and non-toxic with the other.
    rng = random.Random(10)
    toxic_pairs = {"grubby": "blorps", "soggy": "zarns"}
    cases = [
        (rng.choice([*toxic_pairs]), rng.choice([*toxic_pairs.values()]))
        for _ in range(800)
    ]
    texts = [
        f"{insult.title()}, {random_text(rng, 12, 40)} {group}!"
        for insult, group in cases
    ]
    labels = [int(toxic_pairs[insult] == group) for insult, group in cases]
    docs = documents(spark, enumerate(texts))
    model = learn_toxicity(docs, table(spark, LABELS_SCHEMA, enumerate(labels[:600])))
    held_out = score_toxicity(docs, model).where("doc_id >= 600").collect()
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.98


def test_learns_interactions_of_neutral_terms_in_large_vocabulary(spark):
    # Synthetic insults and groups. Each term occurs equally often in toxic and non-toxic texts.
    rng = random.Random(12)
    toxic_pairs = {"grubby": "blorps", "soggy": "zarns"}
    cases = [*product(toxic_pairs, toxic_pairs.values())] * 600
    texts = [
        f"{insult} {random_text(rng, 30, 20_000)} {group}" for insult, group in cases
    ]
    labels = [int(toxic_pairs[insult] == group) for insult, group in cases]
    docs = documents(spark, enumerate(texts))
    model = learn_toxicity(docs, table(spark, LABELS_SCHEMA, enumerate(labels[:2000])))
    held_out = score_toxicity(docs, model).where("doc_id >= 2000").collect()
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.98
    assert len(model.terms) > 20_000


def test_score_includes_all_pairwise_interactions():
    rng = np.random.default_rng(11)
    model = ToxicityModel(
        np.arange(6), np.array(0.3), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    docs = [[], [0, 2, 5], [4], [], [1, 2, 3, 4], []]
    scores = model.probabilities(
        np.array(sum(docs, [])), np.array([len(doc) for doc in docs])
    )
    for doc, score in zip(docs, scores, strict=True):
        interaction_sum = sum(
            model.factors[a] @ model.factors[b] for a, b in combinations(doc, 2)
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-0.3 - model.weights[doc].sum() - interaction_sum))
        )


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark):
    # "grubby" is a synthetic insult.
    training_rows = [
        (n, f"you are {'grubby' * (n % 4 == 0)} number{n % 3}") for n in range(20, 100)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(20, 100)]
    labels += [(20, 0), (21, None), (None, 1), (999, 1), (0, 0), (1, 0)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *training_rows,
        *training_rows[:3],
        (None, EDGE_CASE_TEXTS[-1] + "GRUBBY."),
    ]
    docs = documents(spark, rows, "toxic", "score")
    model = learn_toxicity(
        docs, add_conflicting_columns(table(spark, LABELS_SCHEMA, labels), "text")
    )
    results = collect_records(score_toxicity(docs, model))
    assert len(results) == len(rows)
    assert all(
        row["predicted"] == ("grubby" in (row["text"] or "").lower()) for row in results
    )
    assert preserves_conflicting_columns(results)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n, f"t{n}") for n in range(50)])
    labels = table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(50)])
    config = TrainingConfig(sample_docs=10, steps=50)
    model, repartitioned_model = (
        learn_toxicity(df, labels, config) for df in (docs, docs.repartition(5))
    )
    assert len(model.terms) == 10
    assert np.array_equal(model.weights, repartitioned_model.weights)


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_handles_fewer_than_two_classes(spark, labels, expected):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = learn_toxicity(
        docs, table(spark, LABELS_SCHEMA, labels), TrainingConfig(steps=50)
    )
    assert {row.predicted for row in score_toxicity(docs, model).collect()} == {
        expected
    }
    assert score_toxicity(documents(spark, []), model).isEmpty()

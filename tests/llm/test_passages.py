"""Tests for passage deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import duckdb
import pytest

from ledger_risk.llm.passages import remove_repeated_passages
from ledger_risk.llm.queries import repeated_passages
from ledger_risk.llm.queries_sql import REPEATED_PASSAGES_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    read_parquet_rows,
    split_words,
)
from tests.support import collect_records


def reference_deduplicated_words(rows, window):
    """Yield each row's id, counts and remaining words after removing windows seen under a smaller id."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        removed_indices = set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if min_id_by_window[tuple(words[start : start + window])] < doc_id:
                removed_indices.update(range(start, start + window))
        yield doc_id, len(words), len(removed_indices), [
            w for n, w in enumerate(words) if n not in removed_indices
        ]


def assert_matches_brute_force(spark, rows, window, **options):
    results = collect_records(
        remove_repeated_passages(documents(spark, rows, "n_words"), window, **options)
    )
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], split_words(r["text"]))
        for r in results
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_deduplicated_words(rows, window), key=repr
    )
    assert preserves_conflicting_columns(results)
    return results


def test_repeated_passages_matches_brute_force_and_sql(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    ]
    expected = {
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, n_removed, remaining_words in reference_deduplicated_words(
            rows, 50
        )
    }
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert set(map(tuple, repeated_passages(spark, sample_dir).collect())) == expected
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert set(connection.sql(REPEATED_PASSAGES_SQL).fetchall()) == expected


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 300), (7, 2)])
def test_handles_dense_overlaps_in_small_shards(spark, as_if_huge, window, vocabulary):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-30, 30), random_text(rng, rng.randrange(30), vocabulary))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, rows, window, shard_stretches=12)


def test_handles_frequent_passage_and_edge_case_rows(spark):
    rng = random.Random(1)
    common = random_text(rng, 50)
    too_short = random_text(rng, 49)
    self_repeated = random_text(rng, 60)
    rows = [
        (n, f"{random_text(rng, n % 40)} {common} {random_text(rng, n % 7)}")
        for n in range(100, 400)
    ]
    rows += [(n + 1000, text) for n, text in rows[::9]]
    rows += [
        (2000, f"a {too_short} b"),
        (2001, f"c {too_short} d"),
        (2002, f"{self_repeated} {self_repeated}"),
        (2002, self_repeated),
    ]
    rows += [
        (None, common),
        (3000, f"One,\n\ttwo {common}\nthree  four\n"),
        (3001, common),
    ] * 2
    rows += [*enumerate(EDGE_CASE_TEXTS), (4000, EDGE_CASE_TEXTS[-1] + "end")]
    results_by_id = {
        r["doc_id"]: r
        for r in assert_matches_brute_force(spark, rows, 50, shard_stretches=64)
    }

    assert results_by_id[3000]["text"] == "One,\n\ttwo three  four"
    assert [tuple(span) for span in results_by_id[3000]["removed_spans"]] == [(2, 52)]
    assert [
        results_by_id[n]["text"] for n in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert [results_by_id[n]["n_removed"] for n in (100, 101, 2001, 2002, None)] == [
        0,
        50,
        0,
        0,
        0,
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()

"""Tests for source mixing: word targets, block scheduling and output documents."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledger_risk.llm.mixing import find_golden_ratio_step, plan_mix
from ledger_risk.llm.queries import source_mix
from ledger_risk.runtime import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_records, table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    """Compute per-source word targets, redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.size) for row in usage) == expected
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / max(row.source_size, 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def round_to_whole_documents(row):
    """Round the sampled word count to whole copies of the document, keeping at least one per source."""
    if not row.taken:
        return 0
    copies = (2 * row.taken + row.size) // (2 * row.size)
    return max(copies, row.taken == round(row.target)) * row.size


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(6)
    sources = rng.choices(["big", "Z", "é", "mid", None], [60, 1, 8, 20, 6], k=400)
    return [
        (n, random_text(rng, rng.randrange(1, 90)), source)
        for n, source in enumerate(sources)
    ]


def test_source_mix_meets_targets(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_parquet_rows(sample_dir, "documents")
    ]
    assert_meets_targets(source_mix(spark, sample_dir).collect(), rows)


def test_output_matches_plan_with_edge_case_rows(spark, skewed_rows):
    rows = [*skewed_rows, *skewed_rows[:9], (None, "no id", "Z"), (1, None, "wordless")]
    rows += [(n, text, "big") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = add_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows), "size", "slot")
    mix = plan_mix(docs, (5, 2, 1), block_words=64)
    usage = mix.usage().collect()
    mixed = collect_records(mix.apply(docs))
    assert_meets_targets(usage, rows)

    word_count_diff = Counter()
    for row in usage:
        word_count_diff[row.doc_id] += round_to_whole_documents(row)
    for row in mixed:
        word_count_diff[row["doc_id"]] -= len(split_words(row["text"]))
        originals = [text or "" for doc_id, text, _ in rows if doc_id == row["doc_id"]]
        assert row["text"] in originals
    assert not any(word_count_diff.values())
    positions = [(row["slot"], row["slot_start"]) for row in mixed]
    assert positions == sorted(set(positions))
    assert preserves_conflicting_columns(mixed)


@pytest.mark.parametrize(("target", "uses"), [(2, 1), (11, 1), (12, 2), (37, 5)])
def test_document_at_target_boundary_is_not_split(spark, target, uses):
    texts = [f" {random_text(random.Random(n), 8)}\n" for n in range(4)]
    docs = table(
        spark, DOCUMENTS_SCHEMA, [(n, text, "a") for n, text in enumerate(texts)]
    )
    mixed = plan_mix(docs, {"a": 1}, share=target / 32).apply(docs).collect()
    assert all(doc.text == texts[doc.doc_id] for doc in mixed)
    assert len(mixed) == uses


def test_blocks_are_equal_sized_evenly_spread_and_independent_of_partitioning(
    spark, skewed_rows
):
    docs = table(spark, DOCUMENTS_SCHEMA, skewed_rows)
    weights = {"big": 4, "mid": 2, None: 1}
    pieces = (
        plan_mix(docs, weights, share=0.5, block_words=16).pieces.drop("row").collect()
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_mix = plan_mix(
            docs.repartition(5), weights, share=0.5, block_words=16
        )
        assert sorted(repartitioned_mix.pieces.drop("row").collect()) == sorted(pieces)

    block_sizes = Counter()
    for piece in sorted(pieces):
        assert piece.slot_start == block_sizes[piece.slot, piece.source]
        block_sizes[piece.slot, piece.source] += piece.words
    assert [slot for slot, _ in block_sizes] == list(range(len(block_sizes)))
    assert {source for _, source in block_sizes} == set(weights)
    assert sum(words != 16 for words in block_sizes.values()) <= len(weights)
    for name, weight in weights.items():
        cumulative_counts = accumulate(source == name for _, source in block_sizes)
        assert (
            max(
                abs(count - n * weight / 7)
                for n, count in enumerate(cumulative_counts, 1)
            )
            < 3
        )


@given(st.integers(1, 3000))
def test_golden_ratio_step_visits_every_slot_once(slots):
    step = find_golden_ratio_step(slots)
    assert len({n * step % slots for n in range(slots)}) == slots


def test_empty_input_returns_empty_result(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [])
    mix = plan_mix(docs, (5, 2, 1))
    assert mix.usage().isEmpty()
    assert mix.apply(docs).isEmpty()


def test_duplicates_across_sources_keep_their_source(spark):
    rows = [
        (doc_id, "one two", source)
        for doc_id in (None, 1)
        for source in ("a", "b", None)
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    mixed = plan_mix(docs, {"a": 3, "b": 2, None: 1}).apply(docs).collect()
    assert Counter(doc.source for doc in mixed) == {"a": 3, "b": 2, None: 1}

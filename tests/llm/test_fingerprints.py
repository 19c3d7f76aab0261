"""Test paragraph diffs decoded from fingerprints against multiset differences."""

import random
from collections import Counter

import pytest

from ledger_risk.llm.fingerprints import (
    DEFAULT_NUM_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from ledger_risk.llm.frames import expand_struct
from ledger_risk.llm.queries import document_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_records, table

VERSIONS_SCHEMA = "old string, new string"


def split_paragraphs(text):
    return [line.strip() for line in (text or "").encode().splitlines() if line.strip()]


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(7)

    def generate_paragraphs(count):
        return "".join(f"paragraph {rng.randrange(3 * count)}\n" for _ in range(count))

    rows = [(old, new) for old in EDGE_CASE_TEXTS[:9] for new in EDGE_CASE_TEXTS]
    for num_changed in [*range(40), 3000]:
        shared = generate_paragraphs(rng.choice([0, 5, 500]))
        rows.append(
            (
                shared + generate_paragraphs(num_changed),
                generate_paragraphs(num_changed // 2) + shared,
            )
        )
    return add_conflicting_columns(table(spark, VERSIONS_SCHEMA, rows), "likeness")


@pytest.fixture(scope="module")
def compared(pairs):
    digests = {f"{side}_digests": paragraph_digests(side) for side in ("old", "new")}
    return collect_records(
        expand_struct(pairs, compare_versions("old", "new", "old")).withColumns(digests)
    )


def test_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = split_paragraphs(row["old"])
        new = split_paragraphs(row["new"])
        paragraph_by_digest = dict(
            zip(row["old_digests"] + row["new_digests"], old + new, strict=True)
        )
        change, self_diff = row["changes"]
        assert Counter(map(paragraph_by_digest.get, change.removed)) == Counter(
            old
        ) - Counter(new)
        assert Counter(map(paragraph_by_digest.get, change.added)) == Counter(
            new
        ) - Counter(old)
        intersection_size = (Counter(old) & Counter(new)).total()
        union_size = (Counter(old) | Counter(new)).total()
        assert change.likeness == (intersection_size / union_size if union_size else 1)
        assert (change.fingerprint == row["fingerprint"]) == (
            Counter(old) == Counter(new)
        )
        assert tuple(self_diff) == (row["fingerprint"], [], [], 1, DEFAULT_NUM_CELLS)
    assert preserves_conflicting_columns(compared)


def test_cell_count_scales_with_diff_size_not_text_size(compared):
    changes = [row["changes"][0] for row in compared]
    assert max(change.cells for change in changes) > 3000
    assert all(
        c.cells <= 2 * DEFAULT_NUM_CELLS + 8 * len(c.removed + c.added) for c in changes
    )


def test_comparing_stored_fingerprints_returns_exact_diff_or_null(pairs, compared):
    fingerprints = pairs.withColumns(
        {side: fingerprint(side) for side in ("old", "new")}
    )
    results = collect_records(compare_fingerprints(fingerprints, "old", "new"))
    for row, reference_row in zip(results, compared, strict=True):
        change = reference_row["changes"][0]
        expected = (
            change[1:4] if change.cells == DEFAULT_NUM_CELLS else (None, None, None)
        )
        assert (row["removed"], row["added"], row["likeness"]) == expected


def test_similarity_is_null_for_missing_or_different_size_fingerprints(spark):
    texts = table(spark, VERSIONS_SCHEMA, [("a", None)])
    fingerprints = texts.withColumns(
        {"small": fingerprint("old"), "large": fingerprint("old", 48)}
    )
    for other in ("new", "large"):
        assert (
            compare_fingerprints(fingerprints, "small", other).first().likeness is None
        )


def test_duplicate_documents_have_same_fingerprint(spark, tiny_dir):
    fingerprints = dict(document_fingerprints(spark, tiny_dir).collect())
    distinct_pairs = {
        (doc["text"], fingerprints[doc["doc_id"]])
        for doc in read_parquet_rows(tiny_dir, "documents")
    }
    assert len(distinct_pairs) == len(dict(distinct_pairs)) < len(fingerprints)


def test_empty_input(spark):
    assert expand_struct(
        table(spark, VERSIONS_SCHEMA, []), compare_versions("old", "new")
    ).isEmpty()

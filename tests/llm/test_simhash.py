"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledger_risk.llm.queries import near_duplicates
from ledger_risk.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    read_parquet_rows,
    split_words,
)
from tests.support import collect_records, table


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_near_duplicates_matches_brute_force(spark, tiny_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_parquet_rows(tiny_dir, "documents")
    ]
    expected = {
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(rows)
    }
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert set(map(tuple, near_duplicates(spark, tiny_dir).collect())) == expected


@pytest.mark.parametrize(
    "positions, radius", [(-1, 0), (-1, 3), (0x0F0F00F031, 4), (0b1111, 3)]
)
def test_every_combination_of_differing_bits_has_a_disjoint_mask(positions, radius):
    masks = build_covering_masks(np.array([positions]), radius)[0].tolist()
    assert all(mask and not mask & ~positions for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if positions >> bit & 1], radius
    ):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("bucket_limit", [16, 1024])
def test_skewed_buckets_preserve_connected_components(spark, bucket_limit):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(63) - 2**63
    bit_flips = (rng.sample(range(0, 63, 3), rng.randint(5, 7)) for _ in range(600))
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    df = table(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
    )
    actual = connected_components(
        fingerprints, find_hamming_edges(df, 3, bucket_limit).collect()
    )
    assert actual == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert 10 < len({min(group) for group in actual.values()}) < 550


def test_handles_edge_case_rows_and_large_duplicate_group(spark, as_if_huge):
    text = random_text(random.Random(4), 1500)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (None, "only a null id"),
        (3, "another text"),
    ]
    rows += [(100 + n // 2, f"{text.upper()} ending{n // 10}") for n in range(60)]
    results = near_duplicate_groups(documents(spark, rows, "fingerprint")).collect()
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in results
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_duplicate_groups(rows), key=repr
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (None, "d e f"),
        (7, None),
        (8, ""),
    ]
    deduplicated = collect_records(drop_near_duplicates(documents(spark, rows)))
    actual = sorted(((row["doc_id"], row["text"]) for row in deduplicated), key=repr)
    assert actual == [(2, "A  b c"), (7, None), (None, "d e f")]
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_empty_result(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

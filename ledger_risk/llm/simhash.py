"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

For a Hamming radius r, every bit position is assigned a non-zero vector of r + 1 bits. Each such
vector also defines a mask, which selects the positions whose vector has an odd inner product with
it. For any r vectors there is a non-zero vector orthogonal to all of them, so two fingerprints
within the radius collide under at least one mask: there are no false negatives.

Fingerprints are deduplicated first. A bucket that is still too large for a task is split with new
covering masks over the bits in which its members differ, which preserves the guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.llm.batches import (
    as_bytes,
    to_list_array,
    apply_arrow_udf,
    iter_slices,
)
from ledger_risk.llm.frames import (
    document_key,
    select_documents_by_key,
    materialize,
    expand_struct,
    with_group_aggregates,
)
from ledger_risk.operators.kernels import union_sets
from ledger_risk.operators.networks import connected_components
from ledger_risk.operators.slicing import look_up
from ledger_risk.runtime import self_cleaning

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 1024
HASH_SEED = 42

# A radius of r requires 2 ** (r + 1) - 1 masks.
_MAX_RADIUS = 7

# Number of shingle hashes unpacked into bits at once, at 64 bytes each.
_SHINGLE_BATCH_SIZE = 2**14


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` forms a single shingle. A null text or one without words hashes to zero.
    """
    return apply_arrow_udf(
        partial(_compute_simhashes, width=shingle_words), "bits long", text
    )["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words are matched
    like any other. Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null
    only if every id in the group is null. ``bucket_limit`` bounds the work per task and does not
    affect the result.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_limit)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep one row, with the smallest id, per group found by :func:`near_duplicate_groups`."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, bucket_limit)
    return select_documents_by_key(
        docs, groups.where("key = leader").select("key").distinct()
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same components as the graph of pairs within ``radius`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Each bucket yields fewer edges than members.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"The distance must be from 0 to {_MAX_RADIUS} bits.")
    # A bucket above this size varies in more than r + 1 bits, so every refined mask splits it.
    max_bucket_size = max(bucket_limit, 2 ** (radius + 1))
    initial_masks = build_covering_masks(np.array([-1]), radius)[0].tolist()
    pending = fingerprints.withColumn("masks", F.lit(initial_masks).cast("array<long>"))
    edge_dfs = []
    while True:
        entries = pending.selectExpr(
            "fingerprint", "explode(masks) AS mask"
        ).selectExpr("*", "fingerprint & mask AS bucket")
        if edge_dfs:
            # Deduplicate, since different buckets can be refined into the same sub-bucket.
            entries = materialize(entries.distinct())
        buckets = materialize(
            entries.groupBy("mask", "bucket")
            .agg(
                F.expr("count(*) AS members"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .where("members > 1")
        )
        oversized = buckets.where(f"members > {max_bucket_size}")
        edge_dfs.append(
            look_up(
                entries,
                buckets.where(f"members <= {max_bucket_size}"),
                ["mask", "bucket"],
                "semi",
            )
            .groupBy("mask", "bucket")
            .agg(F.expr("collect_list(fingerprint) AS members"))
            .mapInArrow(partial(_find_bucket_edges, radius=radius), "a long, b long")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, edge_dfs).distinct()
        refined_masks = apply_arrow_udf(
            partial(_refine_masks, radius=radius), "masks array<long>", "varying"
        )
        pending = look_up(
            entries,
            expand_struct(oversized, refined_masks),
            ["mask", "bucket"],
            "inner",
        )


def build_covering_masks(bitsets: np.ndarray, radius: int) -> np.ndarray:
    """Build masks for each bitset so that any ``radius`` of its bits are all excluded by some mask."""
    # Unit vectors come first, so no mask is empty when a bitset has more than r bits set.
    vectors = np.array(sorted(range(1, 2 ** (radius + 1)), key=int.bit_count))
    parity = np.bitwise_count(vectors[:, None] & vectors).astype(np.int64) & 1
    masks = np.zeros((len(bitsets), len(vectors)), np.int64)
    num_assigned = np.zeros(len(bitsets), np.int64)
    for bit in range(64):
        is_set = (bitsets >> bit) & 1
        masks |= (parity[num_assigned % len(vectors)] & is_set[:, None]) << bit
        num_assigned += is_set
    return masks


@self_cleaning
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the canonical key of its group."""
    fingerprint = simhash("text", shingle_words)
    hashed_docs = materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    min_key_expr = "min(struct(key.doc_id IS NULL AS lacks_id, key)) AS first"
    unique_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.expr(min_key_expr))
    )
    edges = find_hamming_edges(unique_fingerprints, radius, bucket_limit)
    nodes = unique_fingerprints.selectExpr("fingerprint AS node", "first")
    components = connected_components(nodes, edges)
    leaders = with_group_aggregates(
        components, ["component"], "min(first).key AS leader"
    )
    return look_up(
        hashed_docs,
        leaders.selectExpr("node AS fingerprint", "leader"),
        ["fingerprint"],
    )


def _compute_simhashes(texts: pa.Array, width: int) -> tuple[np.ndarray]:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for doc_votes, text in zip(bit_votes, as_bytes(texts), strict=True):
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None) for offset in range(min(width, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            doc_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                bits
            )
    return (np.packbits(bit_votes > 0).view(">i8").astype(np.int64),)


def _refine_masks(varying: pa.Array, radius: int) -> tuple[pa.Array]:
    """Build covering masks over each bucket's varying bits, keeping all of its constant bits."""
    bitsets = varying.to_numpy()
    masks = build_covering_masks(bitsets, radius) | ~bitsets[:, None]
    return (to_list_array(masks.ravel(), [masks.shape[1]] * len(masks)),)


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find per slice of buckets and link each fingerprint to its component's minimum."""
    for buckets in (
        chunk for batch in batches for chunk in iter_slices(batch["members"])
    ):
        members = buckets.flatten().to_numpy()
        bucket_ids = np.append(pc.list_parent_indices(buckets).to_numpy(), -1)
        distinct, nodes = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        roots = np.arange(len(distinct))
        indices, offset = np.arange(len(members)), 1
        while len(
            indices := indices[bucket_ids[indices] == bucket_ids[indices + offset]]
        ):
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
            ]
            roots = union_sets(roots, nodes[matches], nodes[matches + offset])
            offset += 1
        is_non_root = distinct[roots] != distinct
        yield pa.record_batch(
            {"a": distinct[roots][is_non_root], "b": distinct[is_non_root]}
        )

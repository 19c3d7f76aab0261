"""Balancing the classes with synthetic minority rows (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledger_risk.domain import NEIGHBOURS, SEED
from ledger_risk.operators.labels import ClassCounts
from ledger_risk.operators.neighbours import find_nearest_neighbours
from ledger_risk.operators.slicing import look_up, slice_skewed_groups
from ledger_risk.runtime import materialize


def minority_neighbours(
    train: DataFrame, k: int = NEIGHBOURS, recall: float | None = None
) -> DataFrame:
    """Find each minority account's ``k`` nearest neighbours within the minority class."""
    label = ClassCounts.of(train).minority_label
    return find_nearest_neighbours(train.where(f"fraudster = {label}"), k, recall)


def smote(
    train: DataFrame,
    k: int = NEIGHBOURS,
    seed: int = SEED,
    recall: float | None = None,
    counts: ClassCounts | None = None,
    neighbours: DataFrame | None = None,
) -> DataFrame:
    """Return the input rows plus enough synthetic minority rows to balance the classes.

    Each synthetic row is interpolated at fraction ``gap`` between a minority account, ``base_id``,
    and one of its ``k`` nearest minority neighbours. Base accounts are used round-robin in
    pseudorandom order. Each random draw is a hash of the seed and the sample index, so the result
    is deterministic regardless of partitioning or task retries. ``recall`` enables the approximate
    neighbour search. Pass precomputed minority ``neighbours`` to skip the search.
    """
    counts = counts or ClassCounts.of(train)
    label = counts.minority_label
    num_minority = counts[label]
    num_synthetic = counts[1 - label] - counts[label]
    originals = train.selectExpr(
        "account_id",
        "fraudster",
        "false AS synthetic",
        "string(NULL) AS base_id",
        "string(NULL) AS neighbour_id",
        "double(NULL) AS gap",
        "features",
    )
    if num_minority < 2 or not num_synthetic:
        return originals

    minority = train.where(f"fraudster = {label}")
    hashed = minority.selectExpr("*", f"xxhash64({seed}, account_id) AS lot")
    base_accounts = slice_skewed_groups(hashed, ["fraudster"], num_minority).scan(
        ["lot", "account_id"], position="turn"
    )
    draws = train.sparkSession.range(num_synthetic).selectExpr(
        f"id % {num_minority} + 1 AS turn",
        f"int(pmod(xxhash64({seed}, 'neighbour', id), {min(k, num_minority - 1)})) + 1 AS neighbour_rank",
        f"shiftrightunsigned(xxhash64({seed}, 'gap', id), 11) / {2**53} AS gap",
    )
    neighbour_features = minority.selectExpr(
        "account_id AS neighbour_id", "features AS neighbour_features"
    )
    if neighbours is None:
        neighbours = find_nearest_neighbours(minority, k, recall)
    # The join key can be skewed: accounts with identical features share the same few neighbours.
    neighbour_pairs = look_up(
        materialize(neighbours), neighbour_features, ["neighbour_id"], "inner"
    )
    synthetic = (
        draws.join(base_accounts, "turn")
        .join(neighbour_pairs, ["account_id", "neighbour_rank"])
        .selectExpr(
            "string(NULL) AS account_id",
            f"{label} AS fraudster",
            "true AS synthetic",
            "account_id AS base_id",
            "neighbour_id",
            "gap",
            "zip_with(features, neighbour_features, (a, b) -> a + gap * (b - a)) AS features",
        )
    )
    return originals.unionByName(synthetic)

"""Label operators: joining labels to features, assigning folds and computing class weights."""

from __future__ import annotations

import logging
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import ACCOUNT_KEY, EPSILON, FOLDS
from ledger_risk.functions.values import sql_text, to_sql_string_list
from ledger_risk.operators.slicing import slice_skewed_groups
from ledger_risk.runtime import materialize

log = logging.getLogger(__name__)


class MissingFeaturesError(ValueError):
    """Raised when labelled accounts have neither transactions nor a summary."""


class ClassCounts(NamedTuple):
    """Account counts for labels 0 and 1, indexable by label."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, labels: DataFrame) -> ClassCounts:
        """Count the rows per class in a DataFrame with a ``fraudster`` column."""
        return cls(
            *labels.selectExpr(
                "count_if(fraudster = 0)", "count_if(fraudster = 1)"
            ).first()
        )

    @property
    def minority_label(self) -> int:
        """The label with fewer accounts, or 1 on a tie."""
        return int(self.positives <= self.negatives)

    def balanced_weights(self) -> tuple[float, float]:
        """Return per-label weights that give both classes the same total and average 1 per row."""
        num_classes = sum(count > 0 for count in self)
        negative, positive = (
            sum(self) / (num_classes * count) if count else 1.0 for count in self
        )
        return negative, positive

    def positive_weights(self) -> tuple[float, float]:
        """Return weights of 1 for negatives and the negative-to-positive ratio for positives."""
        return 1.0, self.negatives / (self.positives + EPSILON)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.where(f"split_name IN ({to_sql_string_list(splits)})")


def sample_accounts(accounts: DataFrame, fraction: float, salt: str = "") -> DataFrame:
    """Sample roughly ``fraction`` of the accounts by id hash, regardless of partitioning.

    Different salts produce independent samples.
    """
    hash_sql = f"shiftrightunsigned(xxhash64({sql_text(salt)}, account_id), 11)"
    return accounts.where(f"{hash_sql} < {fraction * 2**53!r}D")


def align_labels(
    matrix: DataFrame, labels: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Join each label to its account's features.

    A label without features is an input error. It is logged and dropped, or raises
    :class:`MissingFeaturesError` if ``strict`` is set. Filling with zeros instead would train the
    models on incorrect data.
    """
    joined = materialize(
        labels.join(matrix, list(ACCOUNT_KEY), "left").selectExpr(
            *ACCOUNT_KEY, "row_pos", "fraudster", "features"
        )
    )
    unmatched = joined.where("features IS NULL")
    count, example_id = unmatched.selectExpr("count(*)", "min(account_id)").first()
    if count:
        message = (
            f"{count} labelled accounts have no features, for example {example_id!r}."
        )
        if strict:
            raise MissingFeaturesError(message)
        log.warning(message)
    return joined.where("features IS NOT NULL")


def assign_stratified_folds(labels: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` by splitting each class, in ``row_pos`` order, into one block per fold.

    Block sizes come from concatenating the classes in order of first appearance and allocating the
    positions round-robin. Fold sizes differ by at most one row, overall and within each class.
    """
    class_stats = (
        labels.groupBy("fraudster").agg(F.min("row_pos"), F.count("*")).collect()
    )
    fold, offset = F.lit(0), 0
    for label, _, size in sorted(class_stats, key=lambda row: row[1]):
        fold_sizes = [
            len(range((f - offset) % num_folds, size, num_folds))
            for f in range(num_folds)
        ]
        boundary_flags = (f"int(class_rank > {end})" for end in accumulate(fold_sizes))
        fold = F.when(
            F.col("fraudster") == label, F.expr(" + ".join(boundary_flags))
        ).otherwise(fold)
        offset += size
    ranked = slice_skewed_groups(labels, ["fraudster"], offset).scan(
        ["row_pos"], position="class_rank"
    )
    return ranked.select(*labels.columns, fold.alias("fold"))


def weight_by_label(weights: tuple[float, float]) -> Column:
    """Return a column of row weights, given the weights for labels 0 and 1."""
    return F.expr(f"IF(fraudster = 1, {weights[1]!r}D, {weights[0]!r}D)")


def class_weights(labels: DataFrame) -> DataFrame:
    """Add ``balanced_weight`` and ``positive_weight``, two ways to offset class imbalance."""
    counts = ClassCounts.of(labels)
    return labels.withColumns(
        {
            "balanced_weight": weight_by_label(counts.balanced_weights()),
            "positive_weight": weight_by_label(counts.positive_weights()),
        }
    )

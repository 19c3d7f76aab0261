"""The three model families and their hyperparameter grids.

A settings object describes one candidate. ``classifier`` builds its MLlib estimator,
``class_weights`` returns per-label weights to offset class imbalance, and ``effective`` returns the
settings that MLlib actually uses.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from ledger_risk.domain import SEED
from ledger_risk.operators.labels import ClassCounts

# Maximum tree depth supported by MLlib.
_MAX_TREE_DEPTH = 30

# Beyond this depth a tree can have thousands of nodes, and the node count grows with the row count.
_SHALLOW_TREE_DEPTH = 10


@dataclass(frozen=True)
class Forest:
    """Settings for a random forest on oversampled rows. A ``depth`` of None uses MLlib's maximum.

    Setting ``neighbour_recall`` enables approximate nearest neighbour search for oversampling.
    """

    trees: int = 100
    depth: int | None = 15
    min_split_rows: int = 2
    seed: int = SEED
    neighbour_recall: float | None = None

    @property
    def is_deep(self) -> bool:
        return self.effective().depth > _SHALLOW_TREE_DEPTH

    def classifier(self) -> RandomForestClassifier:
        # MLlib's minimum row count applies to each child, not to the node being split. Caching
        # node ids avoids sending the whole partial forest to every task at every level.
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.effective().depth,
            minInstancesPerNode=max(1, self.min_split_rows // 2),
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=self.seed,
        )

    def class_weights(
        self, fit_counts: ClassCounts, train_counts: ClassCounts
    ) -> tuple[float, float]:
        return fit_counts.balanced_weights()

    def effective(self) -> Forest:
        return replace(self, depth=min(self.depth or _MAX_TREE_DEPTH, _MAX_TREE_DEPTH))


@dataclass(frozen=True)
class Boosted:
    """Settings for depth-limited gradient-boosted trees.

    ``weight_positives`` weights fraud by the class ratio of the full training set.
    """

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    weight_positives: bool = False
    seed: int = SEED

    def classifier(self) -> GBTClassifier:
        return GBTClassifier(
            lossType="logistic",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )

    def class_weights(
        self, fit_counts: ClassCounts, train_counts: ClassCounts
    ) -> tuple[float, float]:
        # The class ratio is only meaningful when both classes are present.
        is_weighted = self.weight_positives and all(train_counts)
        return train_counts.positive_weights() if is_weighted else (1.0, 1.0)

    def effective(self) -> Boosted:
        return self


@dataclass(frozen=True)
class BalancedBoosted:
    """Settings for size-limited gradient-boosted trees with balanced class weights in every fit.

    MLlib has no leaf limit, so depth is capped at the smallest value that allows ``max_leaves``.
    """

    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    max_leaves: int = 31
    min_leaf_rows: int = 20
    seed: int = SEED

    def classifier(self) -> GBTClassifier:
        boosted = Boosted(
            self.trees, self.effective().depth, self.learning_rate, seed=self.seed
        )
        return boosted.classifier().setMinInstancesPerNode(self.min_leaf_rows)

    def class_weights(
        self, fit_counts: ClassCounts, train_counts: ClassCounts
    ) -> tuple[float, float]:
        return fit_counts.balanced_weights()

    def effective(self) -> BalancedBoosted:
        depth = min(self.depth, math.ceil(math.log2(self.max_leaves)))
        return replace(self, depth=depth, max_leaves=2**depth)


Settings = Forest | Boosted | BalancedBoosted
Grids = Mapping[str, Sequence[Settings]]


def grid(family: type[Settings], **param_grid: Sequence) -> tuple[Settings, ...]:
    """Return settings for every parameter combination, with the last parameter varying fastest."""
    combinations = product(*param_grid.values())
    return tuple(
        family(**dict(zip(param_grid, values, strict=True))) for values in combinations
    )


def find_shared_fit_settings(
    candidate: Settings, candidates: Sequence[Settings]
) -> Settings:
    """Return the settings of the shared fit used to evaluate ``candidate`` in a grid search.

    Candidates with the same effective settings need only one fit. Boosting adds trees sequentially,
    so among otherwise identical candidates the model with the most trees contains the others.
    """
    effective = candidate.effective()
    if isinstance(effective, Forest):
        return effective
    compatible = (
        c
        for c in candidates
        if replace(c.effective(), trees=effective.trees) == effective
    )
    return replace(effective, trees=max(c.trees for c in compatible))


def with_neighbour_recall(grids: Grids, recall: float | None) -> Grids:
    """Return the grids with ``neighbour_recall`` set on every forest. None means exact search."""
    return {
        name: [
            (
                replace(settings, neighbour_recall=recall)
                if isinstance(settings, Forest)
                else settings
            )
            for settings in candidates
        ]
        for name, candidates in grids.items()
    }


FULL_GRIDS: Grids = {
    "forest": grid(
        Forest, trees=[100, 200], depth=[None, 15, 20], min_split_rows=[2, 5]
    ),
    "boosted": grid(
        Boosted,
        trees=[100, 200],
        depth=[3, 5, 7],
        learning_rate=[0.05, 0.1],
        weight_positives=[False, True],
    ),
    "balanced": grid(
        BalancedBoosted,
        trees=[100, 200],
        depth=[5, 7, 10],
        learning_rate=[0.05, 0.1],
        max_leaves=[31, 50],
    ),
}

# Two small candidates per family, to run the same workflow at a fraction of the cost.
QUICK_GRIDS: Grids = {
    "forest": grid(Forest, trees=[20], depth=[5, 8]),
    "boosted": grid(
        Boosted,
        trees=[10],
        depth=[3],
        learning_rate=[0.3],
        weight_positives=[False, True],
    ),
    "balanced": grid(
        BalancedBoosted, trees=[5, 10], learning_rate=[0.3], max_leaves=[8]
    ),
}

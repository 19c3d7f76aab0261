"""Cross-validated grid search for a model family's best hyperparameters.

MLlib's cross-validator would resample once per candidate and does not expose confusion counts.
This module prepares each fold once, shares one fit between compatible candidates, and runs fits
concurrently. A single neighbour search is reused across folds. To avoid leakage, oversampling uses
only neighbours from the fit's own training rows, never from the held-out fold.

Models are fitted on a sample of labelled accounts capped at about ``spark.ledger_risk.maxFitRows``.
Held-out results and scores always cover every account.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledger_risk.domain import DEFAULT_THRESHOLD, FOLDS
from ledger_risk.models.families import Forest, Settings, find_shared_fit_settings
from ledger_risk.models.fitting import (
    Classifier,
    FitDataset,
    truncate_to_first_trees,
    fit,
    choose_num_partitions,
    with_scores,
)
from ledger_risk.operators.labels import (
    ClassCounts,
    sample_accounts,
    assign_stratified_folds,
)
from ledger_risk.operators.neighbours import keep_k_nearest, neighbours_by_fold
from ledger_risk.runtime import run_concurrently, get_int_setting, materialize

log = logging.getLogger(__name__)

MAX_FIT_ROWS_SETTING = "spark.ledger_risk.maxFitRows"

_DEFAULT_MAX_FIT_ROWS = 2_000_000

# Sentinel for fitting on all folds, with none held out.
_NO_FOLD = -1


class FoldResult(NamedTuple):
    """A candidate's evaluation counts on one held-out fold."""

    fold: int
    held_out: int
    positives: int
    tp: int
    fp: int

    @property
    def f1(self) -> float:
        """F1 score of the fraud class, or 0 if there are no true positives."""
        return 2 * self.tp / (self.tp + self.fp + self.positives) if self.tp else 0.0


@dataclass(frozen=True)
class TunedModel:
    """The best model from a grid search, refitted on all folds, with its effective settings.

    An untuned model has no fold results.
    """

    settings: Settings
    model: Classifier
    folds: Sequence[FoldResult]
    candidate_f1s: Sequence[float]


class _ResamplingConfig(NamedTuple):
    """The forest settings that determine how training rows are oversampled and partitioned."""

    seed: int
    neighbour_recall: float | None
    is_deep: bool


class TrainingData:
    """Labelled train accounts in stratified folds, stored once for all the fits that follow."""

    def __init__(self, train_df: DataFrame, folds: int = FOLDS):
        self.spark = train_df.sparkSession
        self.folds = range(folds)
        self.counts = ClassCounts.of(train_df)
        columns = ["account_id", "fold", "fraudster", "features"]
        self._all = materialize(
            assign_stratified_folds(train_df, folds).select(*columns)
        )
        max_rows = get_int_setting(
            self.spark, MAX_FIT_ROWS_SETTING, _DEFAULT_MAX_FIT_ROWS
        )
        self._sample = sample_accounts(
            self._all, max_rows / max(sum(self.counts), 1), "fit"
        )
        self._fold_counts, self._sampled = run_concurrently(
            self.spark,
            (partial(self._count_folds, rows) for rows in (self._all, self._sample)),
        )
        self._arranged = FitDataset.arrange(
            self._sample, self._left(_NO_FOLD), "account_id"
        ).rows
        self._prepared: dict[tuple[_ResamplingConfig | None, int], FitDataset] = {}
        self._neighbours: dict[tuple[int, float | None], DataFrame] = {}

    def tune(self, name: str, candidates: Sequence[Settings]) -> TunedModel:
        """Run :meth:`search`, or fit the first candidate if a class has fewer rows than folds."""
        if min(self.counts) >= len(self.folds):
            return self.search(name, candidates)
        fallback = candidates[0].effective()
        log.warning("%s: too few accounts in a class to tune; using %s", name, fallback)
        return TunedModel(fallback, self.fit(fallback), (), ())

    def search(self, name: str, candidates: Sequence[Settings]) -> TunedModel:
        """Cross-validate the candidates and refit the first one with the highest mean F1."""
        self._prepare(candidates, [*self.folds, _NO_FOLD])
        shared_fits = {
            candidate: find_shared_fit_settings(candidate, candidates)
            for candidate in candidates
        }
        tree_counts = {
            settings: {c.trees for c in shared_fits if shared_fits[c] == settings}
            for settings in shared_fits.values()
        }
        trials = {
            (settings, fold): partial(self._try, settings, tree_counts[settings], fold)
            for settings, fold in product(tree_counts, self.folds)
        }
        trial_results = dict(
            zip(trials, run_concurrently(self.spark, trials.values()), strict=True)
        )
        cv_results = [
            [trial_results[shared_fits[c], fold][c.trees] for fold in self.folds]
            for c in candidates
        ]
        mean_f1s = [
            fmean(result.f1 for result in fold_results) for fold_results in cv_results
        ]
        best_index = mean_f1s.index(max(mean_f1s))
        best_settings = candidates[best_index].effective()
        log.info(
            "%s: best settings %s, cross-validated F1 %.4f",
            name,
            best_settings,
            mean_f1s[best_index],
        )
        return TunedModel(
            best_settings, self.fit(best_settings), cv_results[best_index], mean_f1s
        )

    def fit(self, settings: Settings) -> Classifier:
        """Fit one model on all folds."""
        self._prepare([settings], [_NO_FOLD])
        return self._fit(settings, _NO_FOLD)

    def out_of_fold_scores(self, settings: Settings) -> DataFrame:
        """Return each training account's ``score`` from a model fitted on the other folds."""
        self._prepare([settings], self.folds)

        def score_fold(fold: int) -> DataFrame:
            model = self._fit(settings, fold)
            held_out_df = self._held_out(fold)
            if isinstance(settings, Forest) and settings.is_deep:
                num_partitions = choose_num_partitions(
                    sum(self._fold_counts[fold]), deep=True
                )
                held_out_df = held_out_df.repartition(num_partitions, "account_id")
            # Materialize each fold; otherwise every task of the union would load all the models.
            return materialize(
                with_scores(held_out_df, {"score": model}).drop("features")
            )

        scored_dfs = run_concurrently(
            self.spark, (partial(score_fold, fold) for fold in self.folds)
        )
        return reduce(DataFrame.union, scored_dfs)

    def _prepare(self, candidates: Iterable[Settings], held_out: Iterable[int]) -> None:
        """Build and cache one training dataset per resampling config and held-out fold."""
        required_keys = set(product(map(_get_resampling_config, candidates), held_out))
        missing_keys = [key for key in required_keys if key not in self._prepared]
        for label, recall in {self._search_for(*key) for key in missing_keys if key[0]}:
            if (label, recall) not in self._neighbours:
                minority_df = self._sample.where(f"fraudster = {label}")
                neighbours_df = neighbours_by_fold(minority_df, recall=recall)
                self._neighbours[label, recall] = materialize(neighbours_df)
        datasets = run_concurrently(
            self.spark, (partial(self._without, *key) for key in missing_keys)
        )
        self._prepared.update(zip(missing_keys, datasets, strict=True))

    def _search_for(
        self, resampling: _ResamplingConfig, fold: int
    ) -> tuple[int, float | None]:
        return self._left(fold).minority_label, resampling.neighbour_recall

    def _without(self, resampling: _ResamplingConfig | None, fold: int) -> FitDataset:
        train_filter = f"fold != {fold}"
        counts = self._left(fold)
        if resampling is None:
            return FitDataset(self._arranged.where(train_filter), counts)
        all_neighbours_df = self._neighbours[self._search_for(resampling, fold)]
        neighbours_df = keep_k_nearest(
            all_neighbours_df.where(f"{fold} NOT IN (fold, neighbour_fold)")
        )
        train_df = self._sample.where(train_filter)
        return FitDataset.oversampled(
            train_df, counts, neighbours_df, resampling.seed, resampling.is_deep
        )

    def _count_folds(self, rows: DataFrame) -> list[ClassCounts]:
        counts = {
            row[:2]: row[2]
            for row in rows.groupBy("fold", "fraudster").count().collect()
        }
        return [
            ClassCounts(counts.get((f, 0), 0), counts.get((f, 1), 0))
            for f in self.folds
        ]

    def _left(self, held_out: int) -> ClassCounts:
        """Return the class counts of the sampled accounts, excluding the held-out fold."""
        train_fold_counts = [
            counts for fold, counts in enumerate(self._sampled) if fold != held_out
        ]
        return ClassCounts(*map(sum, zip(*train_fold_counts, strict=True)))

    def _held_out(self, fold: int) -> DataFrame:
        return self._all.where(f"fold = {fold}")

    def _fit(self, settings: Settings, held_out: int) -> Classifier:
        return fit(
            settings,
            self._prepared[_get_resampling_config(settings), held_out],
            self.counts,
        )

    def _try(
        self, settings: Settings, tree_counts: set[int], fold: int
    ) -> dict[int, FoldResult]:
        """Fit once and evaluate the model on the held-out fold at each tree count."""
        model = self._fit(settings, fold)
        staged_models = {
            f"after_{n}": truncate_to_first_trees(model, n) for n in tree_counts
        }
        count_exprs = (
            f"count_if({stage} > {DEFAULT_THRESHOLD} AND fraudster = {label}) AS {stage}_{label}"
            for stage, label in product(staged_models, (0, 1))
        )
        flagged = (
            with_scores(self._held_out(fold), staged_models)
            .selectExpr(*count_exprs)
            .first()
        )
        counts = self._fold_counts[fold]
        make_result = partial(FoldResult, fold, sum(counts), counts.positives)
        return {
            n: make_result(tp=flagged[f"after_{n}_1"], fp=flagged[f"after_{n}_0"])
            for n in tree_counts
        }


def _get_resampling_config(settings: Settings) -> _ResamplingConfig | None:
    """Return a candidate's resampling config, or None if it does not oversample."""
    if isinstance(settings, Forest):
        return _ResamplingConfig(
            settings.seed, settings.neighbour_recall, settings.is_deep
        )
    return None

"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a low-dimensional factor vector, and every pair of terms in a text
contributes the inner product of their vectors. This captures interactions that a linear model
cannot, such as an insult and a mention of a group scoring higher together than separately.

A text's terms are its lower-cased runs of letters and digits, plus their stems. Feature hashing
bounds the model size regardless of the vocabulary size. Features are binary, so an insult has the
same weight in a long text as in a short one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.domain import SEED
from ledger_risk.llm.batches import (
    WorkerCache,
    EncodedWords,
    to_list_array,
    as_strings,
    apply_arrow_udf,
    hash_texts,
    is_letter_or_mark,
    counts_to_offsets,
    concat_ranges,
    map_characters,
)
from ledger_risk.llm.frames import materialize, expand_struct
from ledger_risk.runtime import self_cleaning

THRESHOLD = 0.5

# Terms that hash to the same bucket share a weight and a factor vector.
_NUM_HASH_BUCKETS = 2**20

# Prefix lengths for language-independent stemming, so that inflections of a word share terms.
_STEM_LENGTHS = (4, 5, 6, 7)

# Some terms correlate with the label by chance. A term's association is discounted by a sigmoid
# that reaches one half at this total information gain, in nats.
_EVIDENCE_SCALE = 8.0

# Prior variance of the weight of a term with no positive association with toxicity.
_NEUTRAL_VARIANCE = 0.01

# Approximate window size of the moving average of squared gradients.
_RMS_WINDOW_STEPS = 200

# The sample is collected in chunks of about this many terms, so the JVM never holds all of it.
_TERMS_PER_FETCH = 2**23


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``sample_docs`` caps the number of labelled training documents, selecting those with the lowest
    id hashes. All terms of the sampled documents are used.
    """

    sample_docs: int = 50_000
    factors: int = 8
    steps: int = 1500
    batch_docs: int = 256
    learning_rate: float = 0.03
    weight_penalty: float = 0.2
    factor_penalty: float = 10.0
    seed: int = SEED


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: a bias, plus a weight and a factor vector for each hashed term.

    ``terms`` is the sorted array of hash buckets seen in training. All other buckets have
    implicitly zero parameters.
    """

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, term_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Score documents, given flattened indices into ``terms`` and per-document ``counts``."""
        vectors = self.factors.take(term_indices, axis=0)
        unary_scores = (
            self.weights[term_indices] - np.einsum("ij,ij->i", vectors, vectors) / 2
        )
        return _predict_probabilities(
            self.bias + _segment_sums(unary_scores, counts),
            _segment_sums(vectors, counts).T,
        )


class _Batch(NamedTuple):
    """A mini-batch of labelled documents, flattened into ``known`` with per-document ``counts``.

    ``known`` indexes into ``places``, which holds the model indices of the batch's distinct terms.
    ``shares`` is the fraction of each term's L2 penalty applied to the batch's mean loss.
    """

    places: np.ndarray
    known: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    shares: np.ndarray


@self_cleaning
def learn_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``docs.text`` and ``labels.toxic``, joined on ``doc_id``.

    Null ids and null labels are ignored. A document with multiple labels is toxic if any of them
    is, duplicate rows count once, and a null text is treated as empty. With no labels every score
    is 1/3, and with a single class every text is predicted as that class.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.expr("max(int(int(toxic) != 0)) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(training.sample_docs)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    hashed = expand_struct(
        labelled, apply_arrow_udf(_hash_terms, "terms array<int>", "text")
    )
    sample = materialize(hashed.drop("text").distinct())
    num_docs, num_toxic = sample.selectExpr("count(*)", "count_if(toxic = 1)").first()

    priors = _compute_term_priors(sample, num_docs, num_toxic)
    num_chunks = 1 + int(priors["docs"].to_numpy().sum()) // _TERMS_PER_FETCH
    with_tiebreaker = sample.withColumn("tie", F.hash("terms"))
    chunk_id = F.pmod(F.hash("doc_id"), F.lit(num_chunks))
    examples = pa.concat_tables(
        with_tiebreaker.where(chunk_id == i).toArrow() for i in range(num_chunks)
    )
    return _fit(examples, priors, training)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability of the full ``text``, and the ``predicted`` label.

    ``predicted`` is 1 when ``score >= THRESHOLD``. A null or empty text is scored from the bias
    alone. Rows are scored independently, including duplicates.
    """
    model_cache = WorkerCache(
        docs.sparkSession, lambda model: (model, _places(model.terms)), model
    )

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cached_model, bucket_to_index = model_cache.get()
        probabilities = cached_model.probabilities(
            *_lookup_term_indices(*_hash_terms(texts), bucket_to_index)
        )
        return probabilities, (probabilities >= THRESHOLD).astype(np.int32)

    return expand_struct(
        docs, apply_arrow_udf(score_batch, "score double, predicted int", "text")
    )


def _compute_term_priors(sample: DataFrame, num_docs: int, num_toxic: int) -> pa.Table:
    """Compute each hashed term's document frequency (``docs``) and its weight's prior ``variance``.

    The variance grows with the strength and significance of the term's association with toxicity.
    """

    def total_entropy(positives: Column, total: Column) -> Column:
        counts = (total, positives, total - positives)
        total_xlogx, pos_xlogx, neg_xlogx = (
            count * F.ln(F.greatest(count, F.lit(1))) for count in counts
        )
        return total_xlogx - pos_xlogx - neg_xlogx

    toxic_freq = F.col("hits")
    doc_freq = F.col("docs")
    base_rate = (num_toxic + 1) / (num_docs + 2)
    conditional_entropy = total_entropy(toxic_freq, doc_freq) + total_entropy(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    information_gain = (
        total_entropy(F.lit(num_toxic), F.lit(num_docs)) - conditional_entropy
    )
    log_odds_ratio = F.greatest(
        F.ln(
            (toxic_freq / base_rate + 1)
            / ((doc_freq - toxic_freq) / (1 - base_rate) + 1)
        ),
        F.lit(0),
    )
    variance = _NEUTRAL_VARIANCE + log_odds_ratio**2 / (
        1 + F.exp(_EVIDENCE_SCALE - information_gain)
    )
    return (
        sample.selectExpr("explode(terms) AS term", "toxic")
        .groupBy("term")
        .agg(F.expr("count(*) AS docs"), F.expr("sum(toxic) AS hits"))
        .select("term", "docs", variance.alias("variance"))
        .toArrow()
        .sort_by("term")
    )


def _fit(
    examples: pa.Table, priors: pa.Table, training: TrainingConfig
) -> ToxicityModel:
    """Minimise the L2-regularised logistic loss over all terms of ``examples``."""
    labels = examples["toxic"].to_numpy()
    rng = np.random.default_rng(training.seed)
    mean_terms = max(1, int(priors["docs"].to_numpy().sum()) / max(len(labels), 1))
    model = ToxicityModel(
        priors["term"].to_numpy(),
        np.array(math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))),
        np.zeros(len(priors), np.float32),
        rng.standard_normal((training.factors, len(priors)), np.float32).T
        * (0.05 / mean_terms),
    )
    if not len(labels):
        return model

    batches = _iter_batches(examples, priors, training.batch_docs, rng)
    optimiser = _RMSPropOptimiser(
        model, priors["variance"].to_numpy(), 1 / mean_terms, training
    )
    for step in range(1, training.steps + 1):
        optimiser.learn(next(batches), step)
    return replace(model, factors=np.ascontiguousarray(model.factors))


def _iter_batches(
    examples: pa.Table, priors: pa.Table, batch_size: int, rng: np.random.Generator
) -> Iterator[_Batch]:
    """Yield random mini-batches indefinitely, independent of the row order of ``examples``."""
    order = pc.sort_indices(
        examples, [("doc_id", "ascending"), ("tie", "ascending")]
    ).to_numpy()
    doc_terms = [terms.values.to_numpy() for terms in examples["terms"]]
    labels = examples["toxic"].to_numpy()
    counts = np.array([len(doc) for doc in doc_terms])
    bucket_to_index = _places(priors["term"].to_numpy())
    doc_freqs = priors["docs"].to_numpy()
    while True:
        batch_rows = rng.choice(order, min(batch_size, len(order)), replace=False)
        terms = np.concatenate([doc_terms[i] for i in batch_rows], dtype=np.intp)
        is_present = np.zeros(_NUM_HASH_BUCKETS, bool)
        is_present[terms] = True
        unique_terms = np.flatnonzero(is_present)
        term_indices = bucket_to_index[unique_terms].astype(np.intp)
        local_indices = _places(unique_terms)[terms].astype(np.intp)
        penalty_fractions = np.bincount(local_indices) / (
            doc_freqs[term_indices] * len(batch_rows)
        )
        yield _Batch(
            term_indices,
            local_indices,
            counts[batch_rows],
            labels[batch_rows],
            penalty_fractions.astype(np.float32),
        )


class _RMSPropOptimiser:
    """Sparse RMSProp (Tieleman and Hinton, 2012) that updates only the terms in each batch.

    Full-size updates to thousands of noisy terms would overwhelm the few informative ones. Step
    sizes are therefore scaled by the prior ``variance`` for weights, and by the vector's norm plus
    ``min_step_scale`` for factors. A factor vector starts near zero and grows geometrically as long
    as some pairwise interaction keeps its gradient pointing in the same direction.
    """

    def __init__(
        self,
        model: ToxicityModel,
        variance: np.ndarray,
        min_step_scale: float,
        training: TrainingConfig,
    ) -> None:
        self._model, self._training = model, training
        self._variance = variance.astype(np.float32)
        self._least_pace = min_step_scale
        self._bias_scale = _RunningRMS(1)
        self._weight_scales = _RunningRMS(len(variance))
        self._factor_scales = _RunningRMS(len(variance))

    def learn(self, batch: _Batch, step: int) -> None:
        """Update the model in place with one gradient step on the batch's regularised mean loss."""
        model = self._model
        training = self._training
        term_indices = batch.places
        learning_rate = training.learning_rate * min(1, 2 * (1 - step / training.steps))

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return _segment_sums(values[batch.known], batch.counts)

        def sum_by_term(values: np.ndarray) -> np.ndarray:
            return np.bincount(batch.known, np.repeat(values, batch.counts)).astype(
                np.float32
            )

        weights = model.weights[term_indices]
        variance = self._variance[term_indices]
        factors = [column[term_indices] for column in model.factors.T]
        factor_sums = [sum_by_doc(values) for values in factors]
        squared_norms = _sum_of_squares(factors)
        probabilities = _predict_probabilities(
            model.bias + sum_by_doc(weights - squared_norms / 2), factor_sums
        )
        errors = (probabilities - batch.labels) / len(batch.labels)

        (bias_rms,) = self._bias_scale.update(np.array([0]), errors.sum() ** 2)
        model.bias[...] -= learning_rate * errors.sum() / bias_rms

        weight_loss_grad = sum_by_term(errors)
        grad = (
            weight_loss_grad
            + training.weight_penalty * batch.shares / variance * weights
        )
        rms = self._weight_scales.update(term_indices, grad**2)
        model.weights[term_indices] = (
            weights - learning_rate * np.minimum(variance, 1) / rms * grad
        )

        # The factor sums include each term's own vector, so subtract the self-interaction.
        self_coeff = training.factor_penalty * batch.shares - weight_loss_grad
        columns = zip(factor_sums, factors, strict=True)
        factor_grads = [
            sum_by_term(errors * totals) + self_coeff * values
            for totals, values in columns
        ]
        rms = self._factor_scales.update(term_indices, _sum_of_squares(factor_grads))
        step_sizes = (
            learning_rate
            * np.minimum(self._least_pace + np.sqrt(squared_norms), 1)
            / rms
        )
        for column, values, grad in zip(
            model.factors.T, factors, factor_grads, strict=True
        ):
            column[term_indices] = values - step_sizes * grad


class _RunningRMS:
    """Tracks the running root mean square (RMS) of each of ``count`` gradients."""

    def __init__(self, count: int) -> None:
        self._visits, self._means = np.zeros((2, count), np.float32)

    def update(self, indices: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Update the moving averages at ``indices`` and return their new RMS values."""
        self._visits[indices] = window_sizes = np.minimum(
            self._visits[indices] + 1, _RMS_WINDOW_STEPS
        )
        means = self._means[indices]
        self._means[indices] = means = means + (squared_grads - means) / window_sizes
        return np.sqrt(means) + 1e-8


def _predict_probabilities(
    unary_scores: np.ndarray, factor_sums: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute each document's probability from its total unary score and per-factor sums."""
    return (1 + np.tanh((unary_scores + _sum_of_squares(factor_sums) / 2) / 2)) / 2


def _sum_of_squares(columns: Iterable[np.ndarray]) -> np.ndarray:
    return sum(column**2 for column in columns)


def _segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(counts), *values.shape[1:]))
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


def _hash_terms(texts: pa.Array) -> tuple[pa.Array]:
    """Return the distinct hashed terms of each text."""
    strings = as_strings(texts)
    normalised = (
        map_characters("".join(strings), _normalise_term_character)
        .tobytes()
        .decode("utf-32-le")
    )
    offsets = counts_to_offsets([len(text) for text in strings]).tolist()
    words = EncodedWords.of(
        pa.array([normalised[start:end] for start, end in pairwise(offsets)])
    )

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    hashes = [hash_texts(words.vocabulary)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        hashes.append(hash_texts(stems.dictionary, seed=stem_length)[stems.indices])
    terms = (np.column_stack(hashes) % _NUM_HASH_BUCKETS).astype(np.uint32)
    is_term = word_lengths[:, None] >= (0, *_STEM_LENGTHS)

    terms_per_word = is_term.sum(axis=1)
    counts = terms_per_word[words.codes]
    flat_terms = terms[is_term][
        concat_ranges(counts_to_offsets(terms_per_word)[words.codes], counts)
    ]
    packed_keys = np.sort(np.repeat(words.owners() << 32, counts) | flat_terms)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    return (
        to_list_array(
            packed_keys.astype(np.int32),
            np.bincount(packed_keys >> 32, minlength=len(texts)),
        ),
    )


def _normalise_term_character(character: str) -> int:
    return ord(
        character.lower()[0]
        if character.isdigit() or is_letter_or_mark(character)
        else " "
    )


def _places(terms: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash bucket to its index in ``terms``, or -1 if absent."""
    bucket_to_index = np.full(_NUM_HASH_BUCKETS, -1, np.int32)
    bucket_to_index[terms] = np.arange(len(terms))
    return bucket_to_index


def _lookup_term_indices(
    doc_terms: pa.Array, bucket_to_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened term indices and per-document counts, dropping terms not in the model."""
    term_indices = bucket_to_index[doc_terms.flatten().to_numpy()]
    doc_indices = pc.list_parent_indices(doc_terms).to_numpy()[term_indices >= 0]
    return term_indices[term_indices >= 0], np.bincount(
        doc_indices, minlength=len(doc_terms)
    )

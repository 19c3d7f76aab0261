"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that also occur in a language's reference text.
A suffix automaton of the reference finds them with one transition per character. Each phrase costs
the bits needed to encode a position in the reference, so the phrase count times that cost estimates
the cross entropy. The language with the lowest total cost is predicted.

Texts are normalised before comparison: letters are lower-cased and word separators are collapsed
to a single space.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_risk.llm.batches import (
    WorkerCache,
    as_strings,
    apply_arrow_udf,
    is_letter_or_mark,
    counts_to_offsets,
    concat_ranges,
    map_characters,
)
from ledger_risk.llm.frames import materialize, expand_struct
from ledger_risk.runtime import self_cleaning, create_literal_df

UNDETERMINED = "und"
SAMPLE_DOCS = 256
REFERENCE_CHARS = 100_000
MIN_SCORE = 0.5

# Limits the references, which are sent to every task. Each builds an automaton of a few megabytes.
MAX_LANGUAGES = 256

# All blocks in a batch are parsed in one vectorised pass, so phrases cannot cross block boundaries.
BLOCK_CHARS = 512

# A phrase costs at least one byte, the cost of a literal character, even with a tiny reference.
_SPELLING_ALPHABET_SIZE = 256

_SPACE, _UNKNOWN, _FIRST_LETTER = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """The reference text for each language, as plain data that can be serialised to JSON."""

    references: Mapping[str, str]


def has_letter(column_name: str) -> Column:
    """Return whether the column contains a letter of any script."""
    return F.col(column_name).rlike(r"\p{L}")


@self_cleaning
def learn_languages(
    docs: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    reference_chars: int = REFERENCE_CHARS,
) -> LanguageModel:
    """Build each language's reference from the ``text`` and ``lang`` of labelled documents.

    For each language, the ``sample_docs`` distinct texts with the lowest hashes are concatenated,
    shortest first, up to ``reference_chars`` characters. Duplicates count once. Rows with a null
    language or no letters are ignored. If no rows remain, the model is empty.
    """
    labelled_df = (
        docs.select("lang", "text", F.xxhash64("text").alias("draw"))
        .where("lang IS NOT NULL")
        .where(has_letter("text"))
    )
    sampled_hashes_df = _sample_per_language(
        labelled_df.select("lang", "draw").distinct(), sample_docs
    )
    references_df = (
        labelled_df.join(F.broadcast(sampled_hashes_df), ["lang", "draw"])
        .select("lang", F.substring("text", 1, reference_chars).alias("text"))
        .distinct()
        .groupBy("lang")
        .applyInArrow(
            lambda group: _build_reference_text(group, reference_chars),
            "lang string, text string",
        )
    )
    return LanguageModel(dict(sorted(references_df.collect())))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of each full ``text`` as ``lang_pred``, and a ``score`` in [0, 1].

    The score is the predicted language's softmax probability, with costs measured in phrases. Ties
    are broken by language name. Null texts and texts with no letters get ``und`` with score 0, as
    do all texts if the model is empty. Rows are classified independently, including duplicates.
    """
    parser_cache = WorkerCache(docs.sparkSession, _CrossParser, dict(model.references))
    output_schema = "lang_pred string, score double"
    return expand_struct(
        docs,
        apply_arrow_udf(
            lambda texts: parser_cache.get().judge(texts), output_schema, "text"
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Run :func:`identify_language` and keep identified rows that score at least ``min_score``."""
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_language(docs, model).where(is_identified)


class SuffixAutomaton:
    """Recognises the substrings of a reference, a sequence of symbols below ``alphabet_size``.

    The transition table is packed into one array by row displacement: a state is the offset of its
    row, and a cell belongs to that row if it stores the symbol being looked up.
    """

    def __init__(self, reference: Sequence[int], alphabet_size: int) -> None:
        transitions = [*_build_suffix_transitions(reference), {}]
        offsets = _compute_row_offsets(transitions)
        self._symbols = np.full(offsets[-1] + alphabet_size, -1, np.int32)
        self._targets = np.zeros(len(self._symbols), np.int32)
        for offset, row in zip(offsets, transitions, strict=True):
            for symbol, target in row.items():
                self._symbols[offset + symbol] = symbol
                self._targets[offset + symbol] = offsets[target]
        self._dead_end = offsets[-1]
        restart_states = [
            offsets[transitions[0].get(symbol, -1)] for symbol in range(alphabet_size)
        ]
        self._restarts = np.array(restart_states, np.int32)

    def count_phrases(self, columns: np.ndarray) -> np.ndarray:
        """Count the phrases in each column's greedy parse. Each unknown symbol is one phrase."""
        states = np.full(columns.shape[1], self._dead_end, np.int32)
        phrase_counts = np.zeros(columns.shape[1], np.int32)
        for symbols in columns:
            cell_indices = states + symbols
            is_new_phrase = self._symbols.take(cell_indices) != symbols
            states = np.where(
                is_new_phrase,
                self._restarts.take(symbols),
                self._targets.take(cell_indices),
            )
            phrase_counts += is_new_phrase
        return phrase_counts


class _CrossParser:
    def __init__(self, references: Mapping[str, str]) -> None:
        letters = sorted(set().union(*references.values()) - {" "})
        self._alphabet = {" ": _SPACE} | {
            c: i for i, c in enumerate(letters, _FIRST_LETTER)
        }
        self._languages = np.array([*references, UNDETERMINED], object)
        self._automata = [
            SuffixAutomaton(
                [self._alphabet[c] for c in text], _FIRST_LETTER + len(letters)
            )
            for text in references.values()
        ]
        self._phrase_bits = np.array(
            [
                math.log2(len(text) + _SPELLING_ALPHABET_SIZE)
                for text in references.values()
            ]
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = as_strings(texts)
        predictions = np.full(len(strings), -1)
        scores = np.zeros(len(strings))
        valid_indices = [
            i for i, text in enumerate(strings) if any(map(str.isalpha, text))
        ]
        if valid_indices and self._automata:
            costs = (
                self._count_phrases([strings[i] for i in valid_indices])
                * self._phrase_bits
            )
            relative_costs = (
                costs - costs.min(axis=1, keepdims=True)
            ) / self._phrase_bits.mean()
            predictions[valid_indices] = costs.argmin(axis=1)
            scores[valid_indices] = 1 / np.exp(-relative_costs).sum(axis=1)
        return self._languages[predictions], scores

    def _count_phrases(self, texts: list[str]) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        joined_text = "".join(f" {text} " for text in texts)
        symbols = map_characters(
            joined_text, lambda c: self._alphabet.get(_normalise_character(c), _UNKNOWN)
        )
        text_offsets = counts_to_offsets([len(text) + 2 for text in texts])[:-1]
        keep_mask = (symbols != _SPACE) | (np.roll(symbols, 1) != _SPACE)
        keep_mask[text_offsets] = True
        lengths = np.add.reduceat(keep_mask, text_offsets, dtype=np.int64)

        padding = -lengths % BLOCK_CHARS
        padded_offsets = counts_to_offsets(lengths + padding)
        padded_symbols = np.full(padded_offsets[-1], _UNKNOWN, np.int32)
        padded_symbols[concat_ranges(padded_offsets[:-1], lengths)] = symbols[keep_mask]
        columns = np.ascontiguousarray(
            padded_symbols.reshape(-1, BLOCK_CHARS).T, np.intp
        )
        counts_by_block = np.column_stack(
            [automaton.count_phrases(columns) for automaton in self._automata]
        )
        return (
            np.add.reduceat(counts_by_block, padded_offsets[:-1] // BLOCK_CHARS)
            - padding[:, None]
        )


def _sample_per_language(hashes_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` lowest hashes (``draw``) for each language.

    Hashes are uniformly distributed, so a language's row count gives a threshold that covers the
    sample with a wide margin. This avoids sorting all of a language's rows.
    """
    spark = hashes_df.sparkSession
    hashes_df = materialize(hashes_df)
    counts_df = hashes_df.groupBy("lang").agg(F.expr("count(*) AS size"))
    if counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages to learn.")
    is_candidate = f"(draw / {2**64}D + 0.5) * size <= {2 * sample_size + 50}"
    candidates = sorted(
        hashes_df.join(F.broadcast(counts_df), "lang")
        .where(is_candidate)
        .drop("size")
        .collect()
    )
    sampled_rows = (
        row
        for _, rows in groupby(candidates, itemgetter(0))
        for row in islice(rows, sample_size)
    )
    return create_literal_df(spark, sampled_rows, hashes_df.schema)


def _normalise_character(character: str) -> str:
    return character.lower()[0] if is_letter_or_mark(character) else " "


def _build_reference_text(sample: pa.Table, max_chars: int) -> pa.Table:
    parts, remaining_chars = [], max_chars
    for text in sorted(
        as_strings(sample["text"].combine_chunks()), key=lambda t: (len(t), t)
    ):
        if remaining_chars > 0:
            parts.append(
                " ".join(
                    text.translate(
                        {ord(c): _normalise_character(c) for c in set(text)}
                    ).split()
                )
            )
            remaining_chars -= len(parts[-1]) + 1
    return pa.table(
        {"lang": sample["lang"][:1], "text": [f" {' '.join(parts)} "[:max_chars]]}
    )


def _build_suffix_transitions(reference: Sequence[int]) -> list[dict[int, int]]:
    """Build each state's transitions incrementally, one symbol at a time (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last_state = [-1], [0], 0
    for symbol in reference:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _compute_row_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Return ascending offsets that pack the transition rows without collisions."""
    offsets, offset, occupied_mask = [], 0, 0
    for row in transitions:
        row_mask = sum(1 << symbol for symbol in row)
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        offsets.append(offset)
        offset = offset + 1
        occupied_mask = (occupied_mask | row_mask) >> 1
    return offsets

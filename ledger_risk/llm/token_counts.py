"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi forward pass then
tracks only the best score and its token count at each position, with no lattice or backtracking.

Ties are broken as in unigram tokenizers (Kudo, 2018): among equally scored paths to a position,
the one whose last piece starts earliest is chosen. Scores are summed in double precision.
"""

from __future__ import annotations

import heapq
import math
import re
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from ledger_risk.llm.batches import Memo, WorkerCache, as_strings, apply_arrow_udf
from ledger_risk.llm.frames import expand_struct
from ledger_risk.sources import filesystem

# SentencePiece's space marker, and the unknown-character penalty below the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores and settings of a unigram tokenizer.

    With ``byte_fallback``, an unknown character counts as one token per byte; otherwise consecutive
    unknown characters count as one token. ``normaliser`` is a serialised SentencePiece model used
    to normalise the text. Without one, spaces are replaced with ``SPACE_MARKER`` and a marker is
    prepended.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> UnigramVocabulary:
        """Load the pieces, scores and normaliser from a SentencePiece model file.

        BPE models are loaded the same way. Token counts then reflect unigram segmentation with the
        model's scores, and differ from the counts its BPE merges would produce.
        """
        model_proto = filesystem.read_bytes(spark, path)
        model = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            i for i in piece_ids if not any(check(i) for check in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)), model_proto)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of the full ``text``.

    A null or empty text has zero tokens. Rows are processed independently, including duplicates.
    """
    counter_cache = WorkerCache(
        docs.sparkSession, PieceCounter, *vars(vocabulary).values()
    )

    def count_batch(texts: pa.Array) -> tuple[list[int]]:
        return (list(map(counter_cache.get().count, as_strings(texts))),)

    return expand_struct(docs, apply_arrow_udf(count_batch, "n_tokens long", "text"))


class PieceCounter:
    """Counts tokens one text at a time, caching the count for each word."""

    def __init__(
        self, scores: dict[str, float], byte_fallback: bool, normaliser: bytes | None
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normaliser = normaliser and SentencePieceProcessor(model_proto=normaliser)
        # Words can be counted independently if no piece, known or unknown, spans a word boundary.
        self._by_word = SPACE_MARKER in scores and not any(
            map(_CROSS_WORD_PATTERN.search, scores)
        )
        self._words = Memo(self._best_count)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        if self._normaliser:
            text = self._normaliser.normalize(text)
        elif text:
            text = SPACE_MARKER + text.replace(" ", SPACE_MARKER)
        return sum(
            map(
                self._words.__getitem__,
                _WORD_PATTERN.findall(text) if self._by_word else [text],
            )
        )

    def _best_count(self, word: str) -> int:
        # Matches are ordered by end position, then longest first. Tie-breaking relies on this.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_matches = [
                (i, (0, 0.0)) for i, c in enumerate(word) if c not in self._characters
            ]
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown_end = -1
        for last_index, (length, score) in matches:
            end = last_index + 1
            if length:
                if (path_score := best_scores[end - length] + score) > best_scores[end]:
                    best_scores[end], counts[end] = path_score, counts[end - length] + 1
            elif (
                path_score := best_scores[last_index] + self._unknown_score
            ) > best_scores[end]:
                added_tokens = (
                    len(word[last_index].encode())
                    if self._byte_fallback
                    else unknown_end != last_index
                )
                best_scores[end], counts[end], unknown_end = (
                    path_score,
                    counts[last_index] + added_tokens,
                    end,
                )
        return counts[-1]

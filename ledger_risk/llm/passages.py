"""Deduplicate passages across documents using sharded Aho-Corasick automata.

A single automaton of all recurring passages would grow with the corpus, and scanning every document
against every shard of it would be quadratic. Instead, passages and text are co-partitioned:

1. Each window of words has an *anchor*, the minimum hash of its n-grams. Identical windows have the
   same anchor. Each document is split into *segments* of consecutive windows that share an anchor.
2. A segment whose anchor appears in no other document cannot contain a duplicate and is filtered
   out. The rest are sharded by anchor. Frequent anchors are salted across several shards, and a
   cross-shard step finds the windows that first occur in another shard.
3. Each shard identifies its recurring windows, chains them into passages and compiles those into
   an automaton. It then scans its segments with the automaton to locate every exact word-level
   match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_risk.llm.batches import (
    WORD_PATTERN,
    EncodedWords,
    as_bytes,
    to_list_array,
    apply_arrow_udf,
    counts_to_offsets,
    concat_ranges,
)
from ledger_risk.llm.frames import (
    join_by_document_key,
    document_key,
    materialize,
    expand_struct,
    with_group_aggregates,
)
from ledger_risk.runtime import delete_spools, self_cleaning

WINDOW_WORDS = 50
SEGMENTS_PER_SHARD = 2048

# An anchor is salted across several shards once it exceeds 1 / _LANES_PER_SHARD of a shard.
_LANES_PER_SHARD = 4

# Periodic text has one anchor regardless of length, so segments are also split at multiples of this.
_SEGMENT_WINDOWS = 1024

# Words are encoded as code points starting at this value, above the surrogate range.
_FIRST_SYMBOL = 0x10000

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_WORD_AND_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_stretches: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove passages from each ``text`` that also occur in a document with a smaller ``doc_id``.

    A word is removed if it is part of ``window`` consecutive words that occur in such a document.
    Windows are matched against the original input, and repeats within a single document are kept.
    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of word indices).
    Whitespace between retained words is preserved, and texts with no removals are unchanged.

    All input rows are returned. Null or empty texts have zero words. Rows with the same ID are not
    deduplicated against each other, and rows with a null ID are excluded from matching.
    ``shard_stretches``, the target number of segments per shard, controls automaton size and does
    not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    annotated_df = join_by_document_key(
        docs, _find_repeated_spans(docs, window, shard_stretches)
    )
    output_schema = (
        f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}"
    )
    return expand_struct(
        annotated_df,
        apply_arrow_udf(_remove_spans, output_schema, "text", "removed_spans"),
    )


@self_cleaning
def _find_repeated_spans(
    docs: DataFrame, window: int, shard_stretches: int
) -> DataFrame:
    """Return the ``key`` and sorted ``removed_spans`` of each document with words to remove."""
    occurrences_df = _find_repeat_occurrences(
        _shard_candidate_segments(docs, window, shard_stretches), window
    )
    spans_expr = F.expr("sort_array(collect_set(struct(start, end))) AS removed_spans")
    return materialize(occurrences_df.groupBy("key").agg(spans_expr))


@self_cleaning
def _shard_candidate_segments(
    docs: DataFrame, window: int, shard_stretches: int
) -> DataFrame:
    """Return segments whose anchor occurs in multiple documents, with ``text`` and ``shard``."""
    # Compute the key before exploding the rows, to avoid hashing each text once per segment.
    texts_df = docs.where("doc_id IS NOT NULL").select(
        document_key().alias("key"), "text"
    )
    output_schema = "stretches array<struct<anchor: long, start: int, words: int>>"
    segments_col = apply_arrow_udf(
        partial(_split_into_segments, window=window), output_schema, "text"
    )["stretches"]
    segments_df = materialize(texts_df.select("key", F.inline(segments_col)))
    segments_per_salt = math.ceil(shard_stretches / _LANES_PER_SHARD)
    shared_segments_df = with_group_aggregates(
        segments_df,
        ["anchor"],
        f"ceil(count(*) / {segments_per_salt}) AS lanes",
        "min(key.doc_id) < max(key.doc_id) AS is_shared",
        having="is_shared",
    )
    collect_segments_expr = F.expr(
        "sort_array(collect_set(struct(start, words, anchor, lanes))) AS stretches"
    )
    candidates_df = materialize(
        shared_segments_df.groupBy("key").agg(collect_segments_expr)
    )
    delete_spools(segments_df)
    num_segments = candidates_df.selectExpr(
        "coalesce(sum(size(stretches)), 1)"
    ).first()[0]
    num_shards = math.ceil(num_segments / shard_stretches)
    return materialize(
        texts_df.join(candidates_df, "key")
        .withColumn("all_words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .selectExpr("key", "all_words", "inline(stretches)")
        .selectExpr(
            "key",
            "start",
            "array_join(slice(all_words, start + 1, words), ' ') AS text",
            f"pmod(xxhash64(anchor, pmod(xxhash64(key, start), lanes)), {num_shards}) AS shard",
            "lanes > 1 AS is_spread",
        )
    )


def _find_repeat_occurrences(segments_df: DataFrame, window: int) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for each passage match outside its first document."""
    key_type = segments_df.schema["key"].dataType.simpleString()
    return (
        segments_df.drop("is_spread")
        .groupBy("shard")
        .cogroup(_find_cross_shard_repeats(segments_df, window).groupBy("told_shard"))
        .applyInArrow(
            lambda segments, cross_shard_repeats: _find_shard_repeats(
                segments,
                cross_shard_repeats["window"].to_numpy().view(np.uint64),
                window,
            ),
            f"key {key_type}, start int, end int",
        )
    )


def _find_cross_shard_repeats(segments_df: DataFrame, window: int) -> DataFrame:
    """Return, for each shard, the windows whose earliest document is in another shard.

    Windows are compared across shards by a 128-bit hash.
    """
    output_schema = "windows array<struct<window: long, check: long>>"
    hashes_col = apply_arrow_udf(
        partial(_hash_windows, window=window), output_schema, "text"
    )
    shard_windows_df = materialize(
        expand_struct(segments_df.where("is_spread"), hashes_col)
        .selectExpr("shard", "key.doc_id", "inline(windows)")
        .groupBy("window", "check", "shard")
        .agg(F.expr("min(doc_id) AS first_here"))
    )
    shared_windows_df = with_group_aggregates(
        shard_windows_df,
        ["window", "check"],
        "min(first_here) AS first_anywhere",
        "count(*) AS shards",
        having="shards > 1",
    )
    return shared_windows_df.where("first_anywhere < first_here").selectExpr(
        "shard AS told_shard", "window"
    )


def _split_into_segments(texts: pa.Array, window: int) -> tuple[pa.Array]:
    words = EncodedWords.of(texts)
    text_indices, window_starts = _enumerate_windows(words, window)
    ngram_size = math.ceil(window / 3)
    ngram_hashes = _rolling_reduce(words.hashes(), ngram_size, _combine_hashes)
    anchors = _rolling_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
        window_starts
    ]
    positions = window_starts - counts_to_offsets(words.counts)[text_indices]
    segment_starts = np.flatnonzero(
        (positions % _SEGMENT_WINDOWS == 0) | (anchors != np.roll(anchors, 1))
    )
    segment_lengths = np.diff(segment_starts, append=len(window_starts)) + window - 1
    segments = pa.StructArray.from_arrays(
        [
            anchors[segment_starts].view(np.int64),
            positions[segment_starts],
            segment_lengths,
        ],
        ["anchor", "start", "words"],
    )
    return (
        to_list_array(
            segments, np.bincount(text_indices[segment_starts], minlength=len(texts))
        ),
    )


def _hash_windows(texts: pa.Array, window: int) -> tuple[pa.Array]:
    words = EncodedWords.of(texts)
    text_indices, window_starts = _enumerate_windows(words, window)
    hash_halves = [
        _rolling_reduce(words.hashes(i), window, _combine_hashes)[window_starts].view(
            np.int64
        )
        for i in (0, 1)
    ]
    digests = pa.StructArray.from_arrays(hash_halves, ["window", "check"])
    return (to_list_array(digests, np.bincount(text_indices, minlength=len(texts))),)


def _find_shard_repeats(
    segments: pa.Table, cross_shard_hashes: np.ndarray, window: int
) -> pa.Table:
    """Scan a shard's segments for its recurring passages and return matches in later documents."""
    words = EncodedWords.of(segments["text"].combine_chunks())
    symbols = (words.codes + _FIRST_SYMBOL).astype("<u4").tobytes().decode("utf-32-le")
    passage_starts, passage_ends, is_cross_shard_repeat = _find_recurring_passages(
        words, _get_doc_ids(segments), cross_shard_hashes, window
    )

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(
        zip(passage_starts.tolist(), passage_ends.tolist(), strict=True)
    ):
        automaton.add_word(symbols[start:end], passage_id)
    automaton.make_automaton()
    matches = automaton.iter(symbols) if len(automaton) else ()
    last_positions, passage_ids = np.fromiter(matches, (np.int64, 2)).T
    first_positions = last_positions + 1 - (passage_ends - passage_starts)[passage_ids]

    # Segments are concatenated for scanning, so a match that crosses a boundary is a false positive.
    segment_indices = words.owners()
    is_within_segment = (
        segment_indices[first_positions] == segment_indices[last_positions]
    )
    first_positions = first_positions[is_within_segment]
    last_positions = last_positions[is_within_segment]
    passage_ids = passage_ids[is_within_segment]
    row_indices = segment_indices[first_positions]
    doc_ids = _get_doc_ids(segments)[row_indices]
    is_duplicate = is_cross_shard_repeat[passage_ids] | (
        doc_ids > _min_by_group(doc_ids, passage_ids, len(passage_starts))[passage_ids]
    )
    offset_deltas = (
        segments["start"].to_numpy() - counts_to_offsets(words.counts)[:-1]
    )[row_indices]
    spans = {
        "start": first_positions + offset_deltas,
        "end": last_positions + 1 + offset_deltas,
    }
    columns = {name: bounds.astype(np.int32) for name, bounds in spans.items()}
    return pa.table({"key": segments["key"].take(row_indices), **columns}).filter(
        is_duplicate
    )


def _find_recurring_passages(
    words: EncodedWords,
    doc_ids: np.ndarray,
    cross_shard_hashes: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one start and end offset per passage, and whether it occurs earlier in another shard.

    A passage is a chain of recurring windows that always occur together, so every occurrence of
    one of those windows is part of a complete occurrence of the passage.
    """
    text_indices, window_starts = _enumerate_windows(words, window)
    hashes = _rolling_reduce(words.hashes(), window, _combine_hashes)[window_starts]
    unique_hashes, first_indices, hash_ids, counts = np.unique(hashes, True, True, True)
    is_cross_shard_repeat = np.isin(unique_hashes, cross_shard_hashes)
    window_doc_ids = doc_ids[text_indices]
    is_recurring = is_cross_shard_repeat.copy()
    is_recurring[
        hash_ids[window_doc_ids != window_doc_ids[first_indices][hash_ids]]
    ] = True

    next_ids = np.where(
        np.diff(text_indices, append=-1) == 0, np.roll(hash_ids, -1), -1
    )
    expected_next_ids = next_ids[first_indices]
    chains_to_next = (
        (expected_next_ids >= 0)
        & (counts == counts[expected_next_ids])
        & (is_cross_shard_repeat == is_cross_shard_repeat[expected_next_ids])
    )
    chains_to_next[hash_ids[next_ids != expected_next_ids[hash_ids]]] = False

    recurring_indices = np.sort(first_indices[is_recurring])
    is_passage_end = ~chains_to_next[hash_ids[recurring_indices]]
    first_windows = recurring_indices[np.roll(is_passage_end, 1)]
    last_windows = recurring_indices[is_passage_end]
    return (
        window_starts[first_windows],
        window_starts[last_windows] + window,
        is_cross_shard_repeat[hash_ids[first_windows]],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Sequence:
    rows = []
    for text, doc_spans in zip(as_bytes(texts), spans.to_pylist(), strict=True):
        if not doc_spans:
            rows.append((text, len(text.split()), 0, []))
            continue
        words, merged_spans = _WORD_AND_WHITESPACE_PATTERN.findall(text), _merge_spans(
            doc_spans
        )
        boundaries = [
            0,
            *(boundary for span in merged_spans for boundary in span),
            len(words),
        ]
        cleaned_text = b"".join(
            b"".join(words[keep_start:keep_end])
            for keep_start, keep_end in zip(
                boundaries[::2], boundaries[1::2], strict=True
            )
        )
        rows.append(
            (
                cleaned_text.rstrip(),
                len(words),
                sum(end - start for start, end in merged_spans),
                merged_spans,
            )
        )
    cleaned_text, *metadata_columns = zip(*rows, strict=True)
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return (
        pa.array(cleaned_text, pa.binary(), is_null).view(pa.string()),
        *metadata_columns,
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged_spans: list[tuple[int, int]] = []
    for span in spans:
        if merged_spans and span["start"] <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(
                merged_spans[-1][1], span["end"]
            )
        else:
            merged_spans.append((span["start"], span["end"]))
    return merged_spans


def _get_doc_ids(segments: pa.Table) -> np.ndarray:
    return segments["key"].combine_chunks().field("doc_id").to_numpy()


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, np.iinfo(values.dtype).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _enumerate_windows(
    words: EncodedWords, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word offset of every window that fits within one text."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
        counts_to_offsets(words.counts)[:-1], window_counts
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes in an order-sensitive way, using the odd multipliers from SplitMix64."""
    mixed = (left * np.uint64(0xBF58476D1CE4E5B9) + right) * np.uint64(
        0x94D049BB133111EB
    )
    return mixed ^ (mixed >> np.uint64(31))

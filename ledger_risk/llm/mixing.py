"""Mix sources to target weights on a low-discrepancy schedule.

Each source's documents are reshuffled for every epoch, concatenated and packed into fixed-size
blocks. The schedule has one slot per block. Slot i maps to the point i times the golden ratio,
modulo one, and that point is bucketed by cumulative weight to select a source. A source's n-th slot
is then assigned its n-th block. Every contiguous range of slots is within a few blocks of the
target weights, so training can stop or resume anywhere.

The points are snapped to a lattice with one cell per slot. Each cell is visited once, so over the
full schedule every source gets exactly its allocated number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledger_risk.domain import SEED
from ledger_risk.llm.batches import WORD_PATTERN
from ledger_risk.llm.frames import (
    document_key,
    select_documents_by_key,
    materialize,
    expand_struct,
)
from ledger_risk.operators.slicing import with_bucket
from ledger_risk.runtime import (
    broadcast_if_small,
    get_shuffle_partitions,
    create_literal_df,
)

Weights = Mapping[str | None, float] | Sequence[float]

MAX_EPOCHS = 3
BLOCK_WORDS = 2048

# Limits the sources table, which is built on the driver and sent to every task.
MAX_SOURCES = 100_000

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_MAX_STEP_CANDIDATES = 64
_LANES_PER_PARTITION = 4

_SOURCES_SCHEMA = (
    "source_no int, source string, source_size long, target double, "
    "quota long, epochs int, lanes int"
)


@dataclass(frozen=True)
class MixPlan:
    """The document sizes and block schedule for a data mix.

    ``sizes`` has a ``row`` ID for each document, with its ``size`` and its source's
    ``source_size`` and ``target``. ``pieces`` is the schedule: each record takes ``words`` words of
    document ``row`` in ``epoch``, from word offset ``start``, and places them at word offset
    ``slot_start`` of the block in ``slot``. A source's pieces sum to its ``quota``.
    """

    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, its source's size and target, and total words ``taken``."""
        usage_df = self.pieces.groupBy("row").agg(F.expr("sum(words) AS taken"))
        return self.sizes.join(usage_df, "row", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled ``docs`` in schedule order, with one row per occurrence.

        Adds the ``slot`` and ``slot_start`` where each occurrence begins. Texts are never
        truncated. The occurrence in which a source reaches its target is kept if at least half of
        it is scheduled, so the source's total is within half that document's size of its target. A
        source's only occurrence is always kept.
        """
        occurrences_df = (
            self.pieces.groupBy("key", "row", "epoch", "size", "quota")
            .agg(
                F.expr("min(struct(slot, slot_start)) AS first"),
                F.expr("sum(words) AS words"),
            )
            .where("2 * words >= size OR words = quota")
            .groupBy("key")
            .agg(F.expr("collect_list(first) AS slot"))
        )
        # The slot column temporarily holds a (slot, slot_start) struct, expanded in the last step.
        scheduled_df = select_documents_by_key(
            docs, materialize(occurrences_df), "source"
        ).withColumn("slot", F.explode("slot"))
        return expand_struct(
            scheduled_df.orderBy("slot.slot", "slot.slot_start"), F.col("slot")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> MixPlan:
    """Schedule a fraction ``share`` of the words in ``docs``, weighted by ``source``.

    ``weights`` maps sources to weights, and unlisted sources are excluded. A sequence is assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed. Each source gets its
    target rounded to the nearest word.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled. Duplicate rows and rows with null IDs are treated as ordinary documents. Empty input
    yields an empty mix. The result is deterministic for the same rows and seed, regardless of
    partitioning.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes_df = materialize(
        docs.select(
            document_key("source").alias("key"), "source", word_count.alias("size")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    source_totals = (
        doc_sizes_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources to weigh.")
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    source_names = [name for name, _ in source_totals]
    source_sizes = [total for _, total in source_totals]
    budget = Fraction(share) * sum(source_sizes)
    targets = allocate_capped_budget(
        budget,
        _resolve_weights(source_names, weights),
        [max_epochs * n for n in source_sizes],
    )

    words_per_bucket = max(
        1, budget / (_LANES_PER_PARTITION * get_shuffle_partitions(spark))
    )
    source_rows = [
        (
            n,
            name,
            word_count,
            float(target),
            round(target),
            math.ceil(target / max(word_count, 1)),
            math.ceil(target / words_per_bucket),
        )
        for n, (name, word_count, target) in enumerate(
            zip(source_names, source_sizes, targets, strict=True)
        )
    ]
    sources_df = create_literal_df(
        spark, source_rows, StructType.fromDDL(_SOURCES_SCHEMA)
    )
    sources_df = broadcast_if_small(
        sources_df, len(source_rows), sum(len(name or "") for name in source_names)
    )
    doc_sizes_df = doc_sizes_df.join(
        sources_df.withColumnRenamed("source", "name"), F.expr("source <=> name")
    )
    slots_df = _build_schedule(
        sources_df,
        [math.ceil(Fraction(round(target), block_words)) for target in targets],
    )
    pieces_df = _pack_blocks(doc_sizes_df, block_words, seed).join(
        slots_df, ["source_no", "block"]
    )
    return MixPlan(
        doc_sizes_df.select("row", "key", "source", "size", "source_size", "target"),
        pieces_df.select(
            "slot",
            "slot_start",
            "source",
            "row",
            "key",
            "size",
            "epoch",
            "start",
            "words",
            "quota",
        ),
    )


def allocate_capped_budget(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over a cap."""
    allocations = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        allocations[i] = min(Fraction(caps[i]), budget * weights[i] / remaining_weight)
        budget = budget - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


def find_golden_ratio_step(num_slots: int) -> int:
    """Find a low-discrepancy step that is coprime to ``num_slots`` and near its golden section.

    A coprime step visits each residue once. The discrepancy of the sequence grows with the terms of
    the continued fraction of ``step / num_slots``.
    """

    def estimate_discrepancy(step: int) -> int:
        dividend, quotient_sum = num_slots, 0
        while step:
            quotient_sum += dividend // step
            dividend, step = step, dividend % step
        return quotient_sum

    min_step = max(
        1, round(num_slots * _INVERSE_GOLDEN_RATIO) - _MAX_STEP_CANDIDATES // 2
    )
    coprime_steps = (
        step
        for step in range(min_step, num_slots + 1)
        if math.gcd(step, num_slots) == 1
    )
    return min(
        islice(coprime_steps, _MAX_STEP_CANDIDATES), key=estimate_discrepancy, default=1
    )


def _resolve_weights(
    source_names: Sequence[str | None], weights: Weights
) -> list[Fraction]:
    is_mapping = isinstance(weights, Mapping)
    weight_values = weights.values() if is_mapping else weights
    if not weight_values or min(weight_values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    source_weights = (
        (weights.get(name, 0) for name in source_names)
        if is_mapping
        else cycle(weights)
    )
    return [Fraction(weight) for weight in islice(source_weights, len(source_names))]


def _build_schedule(sources_df: DataFrame, block_counts: Sequence[int]) -> DataFrame:
    """Return each ``slot`` with its ``source_no`` and its rank within that source as ``block``."""
    num_slots = sum(block_counts)
    point_expr = f"bigint(CAST(slot AS decimal(19)) * {find_golden_ratio_step(num_slots)} % {max(num_slots, 1)})"
    boundaries = [str(boundary) for boundary in accumulate(block_counts)]
    slots_df = sources_df.sparkSession.range(num_slots).toDF("slot")
    slots_df = with_bucket(slots_df, "source_no", point_expr, boundaries)
    slot_positions_df = slots_df.join(
        sources_df.select("source_no", "lanes"), "source_no"
    ).selectExpr("*", f"slot / {max(num_slots, 1)} AS place", "1L AS size")
    return _with_cumulative_offset(slot_positions_df, "slot").selectExpr(
        "slot", "source_no", "offset AS block"
    )


def _pack_blocks(doc_sizes_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle and pack each source's documents, returning the document pieces in each ``block``."""
    shuffled_df = (
        doc_sizes_df.where("size > 0 AND quota > 0")
        .selectExpr("*", "explode(sequence(0, epochs - 1)) AS epoch")
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({seed}, epoch, key), 11) / {2**53}D AS draw",
        )
        .selectExpr("*", "(epoch + draw) / epochs AS place")
    )
    block_range_expr = (
        f"sequence(offset DIV {block_words}, (end - 1) DIV {block_words})"
    )
    return (
        _with_cumulative_offset(shuffled_df, "epoch, key, row")
        .where("offset < quota")
        .selectExpr("*", "least(offset + size, quota) AS end")
        .selectExpr("*", f"explode({block_range_expr}) AS block")
        .selectExpr("*", f"greatest(offset, block * {block_words}) AS first")
        .selectExpr(
            "*",
            f"first % {block_words} AS slot_start",
            "first - offset AS start",
            f"least(end, (block + 1) * {block_words}) - first AS words",
        )
    )


def _with_cumulative_offset(df: DataFrame, tiebreakers: str) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows in the same source.

    Rows are ordered by ``place``, which is uniformly distributed between 0 and 1. This splits a
    source into equal-width range buckets (``lanes``) without sampling, so only the bucket totals
    are processed in a single task.
    """
    bucketed_df = df.selectExpr("*", "floor(place * lanes) AS lane")
    bucket_offsets_df = (
        bucketed_df.groupBy("source_no", "lane")
        .agg(F.expr("sum(size) AS length"))
        .selectExpr(
            "source_no",
            "lane",
            "sum(length) OVER (PARTITION BY source_no ORDER BY lane) - length AS lane_offset",
        )
    )
    window_spec = f"PARTITION BY source_no, lane ORDER BY place, {tiebreakers} ROWS UNBOUNDED PRECEDING"
    return bucketed_df.join(bucket_offsets_df, ["source_no", "lane"]).selectExpr(
        "*", f"lane_offset + sum(size) OVER ({window_spec}) - size AS offset"
    )

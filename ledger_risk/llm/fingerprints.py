"""Document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is inserted into three cells, each storing a count, a sum of digests and a sum of
checksums. Subtracting the tables of two versions cancels their shared digests. A digest can be
recovered from a pure cell (one with a single digest left), and removing it from its other cells can
make those pure in turn. This is known as peeling (Eppstein, Goodrich, Uyeda and Varghese, 2011).
The required table size depends only on the size of the difference, not on document length.

A paragraph is a non-blank line with surrounding whitespace stripped. Each occurrence gets its own
digest, so duplicate paragraphs affect the fingerprint. Paragraph order does not.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from ledger_risk.llm.batches import as_bytes, to_list_array, apply_arrow_udf
from ledger_risk.llm.frames import expand_struct

DEFAULT_NUM_CELLS = 24

_CELLS_PER_DIGEST = 3
_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"


class _DigestEntries(NamedTuple):
    """Digests, each with its table index and a sign: 1 to add it, -1 to subtract it."""

    tables: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def where(self, selector: np.ndarray) -> _DigestEntries:
        return _DigestEntries(*(column[selector] for column in self))


def paragraph_digests(text: Column | str) -> Column:
    """Return a text's paragraph digests in order, for mapping a diff back to its paragraphs."""
    return apply_arrow_udf(_compute_digest_lists, "digests array<long>", text)[
        "digests"
    ]


def fingerprint(text: Column | str, cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Return a text's base64 IBLT with ``cells`` cells. Null or blank text is treated as empty."""
    _validate_cell_count(cells)
    return apply_arrow_udf(
        partial(_compute_fingerprints, cells=cells), "table string", text
    )["table"]


def compare_fingerprints(pairs_df: DataFrame, old: str, new: str) -> DataFrame:
    """Diff two stored fingerprints, adding ``removed`` and ``added`` digests and ``likeness``.

    All three are null if the difference is too large to decode, either fingerprint is null, or
    their sizes differ. Use :func:`compare_versions` to diff those pairs from their texts.
    """
    return expand_struct(
        pairs_df, apply_arrow_udf(_diff_stored_fingerprints, _DIFF_SCHEMA, old, new)
    )


def compare_versions(
    old: Column | str, *new_versions: Column | str, cells: int = DEFAULT_NUM_CELLS
) -> Column:
    """Return a struct of the ``old`` text's ``fingerprint`` and the ``changes`` per new version.

    Each change has that version's ``fingerprint``, the sorted ``removed`` and ``added`` digests,
    and ``likeness``: the Jaccard similarity of the paragraphs, or 1 if neither text has any. If
    peeling fails, the tables are rebuilt at twice the size until it succeeds; ``cells`` reports the
    final size. Null text is treated as empty.
    """
    _validate_cell_count(cells)
    change_ddl = f"fingerprint string, {_DIFF_SCHEMA}, cells int"
    schema_ddl = f"fingerprint string, changes array<struct<{change_ddl}>>"
    return apply_arrow_udf(
        partial(_diff_versions, cells=cells), schema_ddl, old, *new_versions
    )


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _CELLS_PER_DIGEST:
        raise ValueError(
            f"The number of cells must be a multiple of {_CELLS_PER_DIGEST}."
        )


def _compute_digest_lists(texts: pa.Array) -> tuple[pa.Array]:
    return (_group_digests_by_table(_digests(texts), len(texts)),)


def _compute_fingerprints(texts: pa.Array, cells: int) -> tuple[list[str]]:
    return (_encode_tables(_build_tables(len(texts), cells, _digests(texts))),)


def _diff_versions(old: pa.Array, *new_versions: pa.Array, cells: int) -> Sequence:
    num_rows, old_entries = len(old), _digests(old)
    old_tables = _build_tables(num_rows, cells, old_entries)
    changes = []
    for new_entries in map(_digests, new_versions):
        new_tables = _build_tables(num_rows, cells, new_entries)
        diff, sizes = _recover_differences(
            _subtract_tables(old_tables, new_tables), old_entries, new_entries
        )
        columns = [
            _encode_tables(new_tables),
            *_summarise_differences(diff, old_tables),
            sizes,
        ]
        names = ["fingerprint", "removed", "added", "likeness", "cells"]
        changes.append(pa.StructArray.from_arrays(columns, names))
    row_order = np.arange(num_rows * len(changes)).reshape(-1, num_rows).T.ravel()
    change_lists = to_list_array(
        pa.concat_arrays(changes).take(row_order), [len(changes)] * num_rows
    )
    return _encode_tables(old_tables), change_lists


def _diff_stored_fingerprints(old: pa.Array, new: pa.Array) -> Sequence:
    sides = [[base64.b64decode(text) for text in as_bytes(side)] for side in (old, new)]
    sizes = np.array([len(a) * (len(a) == len(b)) for a, b in zip(*sides, strict=True)])
    results = [(None, None, None)] * len(sizes)
    for size in set(sizes) - {0}:
        rows = np.flatnonzero(sizes == size)
        a, b = (
            np.stack([np.frombuffer(side[row], _CELL_DTYPE) for row in rows])
            for side in sides
        )
        diff, decoded_mask = _peel(_subtract_tables(a, b))
        summaries = zip(
            *(column.to_pylist() for column in _summarise_differences(diff, a)),
            strict=True,
        )
        for row, result, is_decoded in zip(rows, summaries, decoded_mask, strict=True):
            if is_decoded:
                results[row] = result
    return list(zip(*results, strict=True))


def _recover_differences(
    tables: np.ndarray, old_entries: _DigestEntries, new_entries: _DigestEntries
) -> tuple[_DigestEntries, np.ndarray]:
    """Peel each difference table, doubling its size on failure. Return entries and final sizes."""
    pending = np.arange(len(tables))
    sizes = np.zeros(len(tables), np.int32)
    recovered = []
    while len(pending):
        diff, decoded_mask = _peel(tables)
        recovered.append(
            diff._replace(tables=pending[diff.tables]).where(decoded_mask[diff.tables])
        )
        sizes[pending], pending = tables.shape[1], pending[~decoded_mask]
        resized_tables = []
        for entries in (old_entries, new_entries):
            failed = entries.where(np.isin(entries.tables, pending))
            reindexed = failed._replace(tables=np.searchsorted(pending, failed.tables))
            resized_tables.append(
                _build_tables(len(pending), 2 * tables.shape[1], reindexed)
            )
        tables = _subtract_tables(*resized_tables)
    return _concat_entries(recovered), sizes


def _peel(tables: np.ndarray) -> tuple[_DigestEntries, np.ndarray]:
    """Peel tables in place. Return the recovered entries and a mask of fully decoded tables."""
    width = tables.shape[1]
    flat_cells = tables.reshape(-1)
    peeled = []
    candidates = np.arange(len(flat_cells))
    for _ in range(width):
        candidates = candidates[np.abs(flat_cells["count"][candidates]) == 1]
        cells = flat_cells[candidates]
        signs = cells["count"]
        digests = cells["digests"] * signs.astype(np.uint64)
        is_pure = (
            _compute_checksums(digests) * signs.astype(np.uint32) == cells["checks"]
        )
        entries = _deduplicate_entries(
            _DigestEntries(candidates // width, digests, signs).where(is_pure)
        )
        peeled.append(entries)
        if not len(entries.digests):
            break
        candidates = _insert_entries(tables, entries._replace(signs=-entries.signs))
    return _concat_entries(peeled), ~tables.view(np.uint64).any(axis=1)


def _summarise_differences(
    diff: _DigestEntries, old_tables: np.ndarray
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the removed digests, added digests and Jaccard similarity for each table."""
    diff = _deduplicate_entries(diff)
    removed, added = (
        _group_digests_by_table(diff.where(diff.signs == s), len(old_tables))
        for s in (1, -1)
    )
    num_paragraphs = old_tables["count"].sum(axis=1) // _CELLS_PER_DIGEST
    intersection = num_paragraphs - removed.value_lengths().to_numpy()
    union = num_paragraphs + added.value_lengths().to_numpy()
    return (
        removed,
        added,
        pa.array(np.where(union > 0, intersection / np.maximum(union, 1), 1.0)),
    )


def _digests(texts: pa.Array) -> _DigestEntries:
    digests, counts = [], []
    for text in as_bytes(texts):
        occurrences: Counter[bytes] = Counter()
        for paragraph in filter(None, map(bytes.strip, text.splitlines())):
            occurrences[paragraph] += 1
            digests.append(xxhash.xxh64_intdigest(paragraph, occurrences[paragraph]))
        counts.append(occurrences.total())
    table_ids = np.repeat(np.arange(len(counts)), counts)
    return _DigestEntries(
        table_ids, np.array(digests, np.uint64), np.ones(len(digests), np.int32)
    )


def _build_tables(num_tables: int, cells: int, entries: _DigestEntries) -> np.ndarray:
    tables = np.zeros((num_tables, cells), _CELL_DTYPE)
    _insert_entries(tables, entries)
    return tables


def _insert_entries(tables: np.ndarray, entries: _DigestEntries) -> np.ndarray:
    """Add each entry to one cell in each of its three subtables and return the updated indices."""
    width = tables.shape[1]
    flat_cells = tables.reshape(-1)
    indices = []
    subtable_size = width // _CELLS_PER_DIGEST
    deltas = {
        "count": 1,
        "digests": entries.digests,
        "checks": _compute_checksums(entries.digests),
    }
    for start in range(0, width, subtable_size):
        offsets = (
            _splitmix64(entries.digests, width + start) % np.uint64(subtable_size)
        ).astype(np.int64)
        indices.append(entries.tables * width + start + offsets)
        for field, delta in deltas.items():
            np.add.at(
                flat_cells[field],
                indices[-1],
                delta * entries.signs.astype(_CELL_DTYPE[field]),
            )
    return np.concatenate(indices)


def _subtract_tables(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    difference = old.copy()
    for field in _CELL_DTYPE.names:
        difference[field] -= new[field]
    return difference


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return _splitmix64(digests, 0).astype(np.uint32)


def _splitmix64(digests: np.ndarray, salt: int) -> np.ndarray:
    """Apply the SplitMix64 output function to the salted digests."""
    mixed = digests + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def _deduplicate_entries(entries: _DigestEntries) -> _DigestEntries:
    """Deduplicate the digests within each table and sort them as signed integers."""
    ordered = entries.where(
        np.lexsort((entries.digests.view(np.int64), entries.tables))
    )
    is_first = np.ones(len(ordered.tables), bool)
    is_first[1:] = (np.diff(ordered.tables) != 0) | (np.diff(ordered.digests) != 0)
    return ordered.where(is_first)


def _concat_entries(parts: Sequence[_DigestEntries]) -> _DigestEntries:
    return _DigestEntries(*map(np.concatenate, zip(*parts, strict=True)))


def _group_digests_by_table(entries: _DigestEntries, num_tables: int) -> pa.Array:
    return to_list_array(
        entries.digests.view(np.int64),
        np.bincount(entries.tables, minlength=num_tables),
    )


def _encode_tables(tables: np.ndarray) -> list[str]:
    return [base64.b64encode(table).decode() for table in tables.view(np.uint8)]

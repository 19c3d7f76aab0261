"""Helpers for vectorised text processing over size-bounded slices of Arrow batches."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

T = TypeVar("T")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are tens of times the slice size and should roughly fit in the CPU cache.
_SLICE_BYTES = 2**20

# These limits cap each memoization cache at about 100 MB.
_CACHE_MAX_ENTRIES = 400_000
_CACHE_MAX_KEY_LENGTH = 48


def apply_arrow_udf(
    func: Callable[..., Sequence], schema_ddl: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to Arrow slices of the inputs and return a struct matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                columns = zip(func(*batch_slice.flatten()), arrow_fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # The UDF is deterministic, but marking it otherwise stops downstream filters re-evaluating it.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    columns = (
        F.col(column) if isinstance(column, str) else column for column in inputs
    )
    return udf(F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns))))


def iter_slices(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most 1 MiB. A larger row is yielded on its own."""
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        yield from iter_slices(batch[: len(batch) // 2])
        yield from iter_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


class WorkerCache(Generic[T]):
    """A value built once per Python worker from broadcast data and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *data: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]


class Memo(dict):
    """A memoization cache that only stores results for short keys and is cleared when full."""

    def __init__(self, func: Callable) -> None:
        self._function = func

    def __missing__(self, key: Hashable) -> object:
        value = self._function(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def hash_texts(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    hashes = map(xxhash.xxh3_64_intdigest, as_bytes(texts), repeat(seed))
    return np.fromiter(hashes, np.uint64, len(texts))


def to_list_array(values: pa.Array | np.ndarray, counts: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def map_characters(text: str, encode_char: Callable[[str], int]) -> np.ndarray:
    """Map each character through ``encode_char``, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    counts = np.bincount(code_points)
    unique_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), "<i4")
    lookup[unique_points] = [
        encode_char(chr(code_point)) for code_point in unique_points
    ]
    return lookup[code_points]


def is_letter_or_mark(character: str) -> bool:
    """Return whether a character is a letter or a combining mark, as vowels are in many scripts."""
    return unicodedata.category(character)[0] in "LM"


@dataclass(frozen=True)
class EncodedWords:
    """Flattened, dictionary-encoded words of a batch of texts. ``codes`` index ``vocabulary``."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the words. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.indices.to_numpy(), counts, encoded.dictionary)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_texts(self.vocabulary, seed)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

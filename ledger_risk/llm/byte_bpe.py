"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of
its own bytes (van Antwerpen and Neubeck, 2024). The encoder therefore picks the longest token that
is compatible with the previous one, and backtracks when there is none. Only one valid sequence
reaches any position, so each position is backtracked from at most once.

Bytes are represented as Latin-1 strings so the vocabulary's Aho-Corasick automaton can match them.
Letters and digits follow Unicode 16, as in tiktoken. Newer ones are split like any other symbol.
"""

from __future__ import annotations

import base64
import math
import re
import struct
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from ledger_risk.llm.batches import (
    Memo,
    WorkerCache,
    as_bytes,
    to_list_array,
    as_strings,
    apply_arrow_udf,
)
from ledger_risk.llm.frames import expand_struct
from ledger_risk.sources import filesystem

# Pre-tokenisation pattern: contractions, or runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and digits added after Unicode 16 that the regex package recognises.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)

# The first character class is only an optimisation: most characters fall below these ranges.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{_NEWER_UNICODE_RANGES}])")
_NONCHARACTER = "\uffff"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_TOKEN = -1


@dataclass(frozen=True)
class ByteVocabulary:
    """BPE merge ranks, which also serve as token ids, and the pre-tokenisation pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Read a rank file with one base64-encoded token and its rank per line."""
        fields = filesystem.read_bytes(spark, path).split()
        tokens = map(base64.b64decode, fields[::2])
        ranks = map(int, fields[1::2])
        return cls(dict(zip(tokens, ranks, strict=True)), pattern)


def encode(
    docs: DataFrame, vocabulary: ByteVocabulary, packed: bool = False
) -> DataFrame:
    """Tokenise ``text`` without truncation or special tokens, adding ``ids`` and ``n_tokens``.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers
    that training loaders can memory-map. Null or empty text produces no ids. Each row is encoded
    independently, including duplicates.
    """
    schema_ddl = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    encode_batch = _make_encode_fn(docs.sparkSession, vocabulary, packed)
    return expand_struct(docs, apply_arrow_udf(encode_batch, schema_ddl, "text"))


def decode(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode packed or array ``ids`` from :func:`encode` into a binary ``decoded`` column.

    The result is null if ``ids`` is null or truncated, or if any id is null or out of vocabulary.
    """
    decode_batch = _make_decode_fn(df.sparkSession, vocabulary)
    return expand_struct(
        df, apply_arrow_udf(lambda ids: [decode_batch(ids)], "decoded binary", "ids")
    )


def round_trip(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Encode to packed ids and decode them again in the same Python worker."""
    encode_batch = _make_encode_fn(docs.sparkSession, vocabulary, packed=True)
    decode_batch = _make_decode_fn(docs.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids, counts = encode_batch(texts)
        return ids, counts, decode_batch(ids)

    schema_ddl = "ids binary, n_tokens long, decoded binary"
    return expand_struct(docs, apply_arrow_udf(encode_and_decode, schema_ddl, "text"))


class Encoder:
    """Encodes one text at a time, caching encoded pieces and token-pair compatibility checks."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()} | {
            _NO_TOKEN: ""
        }
        self._lengths = {rank: len(token) for rank, token in self._tokens.items()}
        self._shorter = {
            rank: self._longest_prefix(token) for rank, token in self._tokens.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (rank, len(token) - 1))
        self._automaton.make_automaton()
        self._pattern = regex.compile(pattern)
        self._pieces = Memo(self._encode_piece)
        self._compatible = Memo(self._stay_apart)

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of a text."""
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked = _NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text)
        return [
            text[piece.start() : piece.end()]
            for piece in self._pattern.finditer(masked)
        ]

    def _encode_piece(self, piece: str) -> bytes:
        byte_str = piece.encode().decode("latin-1")
        ids = (
            [self._ranks[byte_str]]
            if byte_str in self._ranks
            else self._backtrack(byte_str)
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, byte_str: str) -> list[int]:
        size = len(byte_str)
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_pos, (token, offset) in self._automaton.iter(byte_str):
            longest_match[last_pos - offset] = token

        lengths = self._lengths
        prefixes = self._shorter
        compatible = self._compatible
        stack = [_NO_TOKEN]
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < size:
            if token == _NO_TOKEN:
                dead_ends.add(pos)
                pos -= lengths[stack[-1]]
                token = prefixes[stack.pop()]
            elif (end := pos + lengths[token]) not in dead_ends and compatible[
                stack[-1], token
            ]:
                stack.append(token)
                pos, token = end, longest_match[end]
            else:
                token = prefixes[token]
        return stack[1:]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether BPE (lowest rank, leftmost first) reproduces the pair from its bytes."""
        tokens = [self._tokens[token] for token in pair if token != _NO_TOKEN]
        parts = list("".join(tokens))
        get_rank = self._ranks.get
        ranks = [get_rank(a + b, math.inf) for a, b in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) != math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts == tokens

    def _longest_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((self._ranks[p] for p in prefixes if p in self._ranks), _NO_TOKEN)


def _make_encode_fn(
    spark: SparkSession, vocabulary: ByteVocabulary, packed: bool
) -> Callable:
    encoder = WorkerCache(spark, Encoder, dict(vocabulary.ranks), vocabulary.pattern)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, list[int]]:
        rows = list(map(encoder.get().encode, as_strings(texts)))
        counts = [len(row) // _TOKEN_ID_DTYPE.itemsize for row in rows]
        return (
            pa.array(rows, pa.binary()) if packed else _unpack_token_ids(rows)
        ), counts

    return encode_batch


def _make_decode_fn(spark: SparkSession, vocabulary: ByteVocabulary) -> Callable:
    token_lookup = WorkerCache(spark, _build_token_lookup, dict(vocabulary.ranks))

    def decode_batch(ids: pa.Array) -> pa.Array:
        is_valid = ids.is_valid()
        if not isinstance(ids, pa.ListArray):
            rows = as_bytes(ids)
            is_valid = pc.and_(
                is_valid, [len(row) % _TOKEN_ID_DTYPE.itemsize == 0 for row in rows]
            )
            ids = _unpack_token_ids(
                [b"" if len(row) % _TOKEN_ID_DTYPE.itemsize else row for row in rows]
            )
        vocab_ids, tokens = token_lookup.get()
        token_bytes = tokens.take(
            pc.index_in(ids.flatten().cast(vocab_ids.type), vocab_ids)
        )
        decoded = pc.binary_join(
            to_list_array(token_bytes, ids.value_lengths().fill_null(0)), b""
        )
        return pc.if_else(is_valid, decoded, None)

    return decode_batch


def _unpack_token_ids(rows: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(rows), _TOKEN_ID_DTYPE)
    return to_list_array(ids, [len(row) // _TOKEN_ID_DTYPE.itemsize for row in rows])


def _build_token_lookup(ranks: Mapping[bytes, int]) -> tuple[pa.Array, pa.Array]:
    return pa.array(ranks.values(), pa.int64()), pa.array(ranks.keys(), pa.binary())

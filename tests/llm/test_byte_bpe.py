"""Test the backtracking BPE encoder against tiktoken and with round trips."""

import hashlib
import random
import struct
import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_risk.llm.byte_bpe import ByteVocabulary, Encoder, decode, encode
from ledger_risk.llm.queries import encoding_round_trip
from ledger_risk.llm.tables import BYTE_RANKS_FILE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    read_parquet_rows,
)
from tests.support import collect_records, table


def build_reference_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    pattern = vocabulary.pattern
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteVocabulary.read(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(spark, request):
    vocabulary = ByteVocabulary.read(spark, resolve_tokenizer_path(request.param))
    return Encoder(
        vocabulary.ranks, vocabulary.pattern
    ).encode, build_reference_encoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    st.text()
    | st.text(st.characters(max_codepoint=0x7FF))
    | st.text("aabe n'st\n\t=-0日本🙂 ", max_size=200)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, text):
    encoder, reference = encoders
    assert encoder(text) == pack_token_ids(reference(text))


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(encoders):
    encoder, reference = encoders
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    for start in range(0, len(characters), 1000):
        # The apostrophe starts a contraction after a letter or digit, but attaches to other symbols.
        text = "".join(
            f"{character}'s" for character in characters[start : start + 1000]
        )
        assert encoder(text) == pack_token_ids(reference(text))


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_ranks_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    extra_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        extra_tokens, len(extra_tokens)
    )
    vocabulary = ByteVocabulary({token: rank for rank, token in enumerate(tokens)})
    encoder = Encoder(vocabulary.ranks, vocabulary.pattern).encode
    reference = build_reference_encoder(vocabulary)
    for length in range(80):
        text = "".join(rng.choices("ab", k=length))
        assert encoder(text) == pack_token_ids(reference(text))


def test_round_trip_query_matches_tiktoken(spark, sample_dir, vocabulary):
    reference = build_reference_encoder(vocabulary)
    results = encoding_round_trip(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    assert len(results) == len(texts)
    for doc_id, *digests in results:
        ids = reference(texts[doc_id])
        contents = (pack_token_ids(ids), texts[doc_id].encode())
        assert digests == [
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in contents),
        ]


@pytest.mark.parametrize("is_packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, is_packed):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "<|endoftext|>")], "ids", "decoded"
    )
    results = collect_records(decode(encode(docs, vocabulary, is_packed), vocabulary))
    reference = build_reference_encoder(vocabulary)
    assert len(results) == len(EDGE_CASE_TEXTS) + 1
    for row in results:
        ids = reference(row["text"] or "")
        assert (row["n_tokens"], row["ids"]) == (
            len(ids),
            pack_token_ids(ids) if is_packed else ids,
        )
        assert row["decoded"] == (row["text"] or "").encode()
    assert preserves_conflicting_columns(results)


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    array_df = table(
        spark, "ids array<int>", [(None,), ([64, None],), ([-1],), ([10**6],), ([64],)]
    )
    assert [row.decoded for row in decode(array_df, vocabulary).collect()] == [
        None
    ] * 4 + [b"a"]
    binary_df = table(spark, "ids binary", [(None,), (b"@\0",), (b"@\0\0\0",)])
    assert [row.decoded for row in decode(binary_df, vocabulary).collect()] == [
        None,
        None,
        b"a",
    ]


def test_empty_input(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).isEmpty()

"""Tests for token counts against the Hugging Face Tokenizers and SentencePiece unigram models."""

import random
import struct
from dataclasses import astuple

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from ledger_risk.llm.queries import unigram_token_counts
from ledger_risk.llm.tables import PIECES_FILE, resolve_tokenizer_path
from ledger_risk.llm.token_counts import (
    SPACE_MARKER,
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    read_parquet_rows,
)
from tests.support import collect_records

# Appending this field to a serialized SentencePiece model overrides its type with "unigram".
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


def build_reference_token_counter(vocabulary):
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256 * vocabulary.byte_fallback)
    ]
    pieces = [("<unk>", min_score), *fallback_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    return lambda text: (
        len(tokenizer.encode(SPACE_MARKER + text.replace(" ", SPACE_MARKER)))
        if text
        else 0
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return UnigramVocabulary.read(spark, resolve_tokenizer_path(PIECES_FILE))


def test_unigram_token_counts_match_reference_tokenizer(spark, sample_dir, vocabulary):
    reference_counter = build_reference_token_counter(vocabulary)
    expected = {
        doc["doc_id"]: reference_counter(doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    results = unigram_token_counts(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens for row in results} == expected


def test_paragraph_token_counts_match_sentencepiece(
    spark, tiny_dir, tmp_path, vocabulary
):
    # SentencePiece sums in single precision, so the -1e9 score that a BPE model assigns to runs of
    # spaces rounds away all other scores. Replace it with a moderate score for both implementations.
    patched_model = vocabulary.normaliser.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -32_000)
    )
    (path := tmp_path / "unigram.model").write_bytes(
        patched_model + UNIGRAM_TRAINER_SPEC
    )
    processor = SentencePieceProcessor(model_file=str(path))
    counter = PieceCounter(*astuple(UnigramVocabulary.read(spark, str(path))))
    lines = [
        line
        for doc in read_parquet_rows(tiny_dir, "documents")
        for line in doc["text"].splitlines()
    ]
    assert list(map(counter.count, lines)) == list(map(len, processor.encode(lines)))


@pytest.mark.parametrize("seed", range(40))
def test_ties_and_unknown_characters_match_reference_tokenizer(seed):
    rng = random.Random(seed)
    letters = "abé" + SPACE_MARKER * (seed % 3 == 0)
    pieces = {"".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(25)}
    pieces |= {SPACE_MARKER + piece for piece in sorted(pieces)[::3]} | {
        SPACE_MARKER * rng.randint(1, 2)
    }
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.2)) for piece in sorted(pieces)
    }
    vocabulary = UnigramVocabulary(scores, byte_fallback=seed % 2 == 0)
    counter = PieceCounter(*astuple(vocabulary)).count
    reference_counter = build_reference_token_counter(vocabulary)
    for length in range(60):
        text = "".join(rng.choices("aaabbbéé ?日", k=length))
        assert counter(text) == reference_counter(text), text


def test_handles_edge_case_rows(spark, vocabulary):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")], "n_tokens")
    results = collect_records(count_tokens(docs, vocabulary))
    reference_counter = build_reference_token_counter(vocabulary)
    assert [row["n_tokens"] for row in results] == [
        reference_counter(text) for text in [*EDGE_CASE_TEXTS, "no id"]
    ]
    assert preserves_conflicting_columns(results)


def test_empty_input_returns_empty_result(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()

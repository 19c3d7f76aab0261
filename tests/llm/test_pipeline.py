"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from ledger_risk.llm.byte_bpe import ByteVocabulary
from ledger_risk.llm.frames import materialize
from ledger_risk.llm.mixing import plan_mix
from ledger_risk.llm.tables import BYTE_RANKS_FILE, DOCUMENTS, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    add_conflicting_columns,
    split_words,
)
from tests.llm.test_byte_bpe import build_reference_encoder
from tests.llm.test_mixing import assert_meets_targets, round_to_whole_documents
from tests.llm.test_passages import reference_deduplicated_words
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import table, write_parquet


@pytest.fixture(scope="module")
def steps(spark, tiny_dir):
    """Run the pipeline on realistic and edge-case rows and return each stage's input and output."""
    rows = [tuple(doc.values()) for doc in read_parquet_rows(tiny_dir, "documents")]
    rows += [(-n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [*rows[:5], (None, " ".join(reversed(rows[0][1].split())), None, "src1", 0)]
    docs = table(spark, DOCUMENTS.schema, rows)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, DOCUMENTS.schema, []).dtypes
        result = materialize(
            stage(
                spark, add_conflicting_columns(docs, "score", "slot", "ids"), tiny_dir
            )
        )
        docs, rows_by_stage[name] = result, (docs.collect(), result.collect())
    return rows_by_stage


def test_language_id_drops_only_documents_without_a_language(steps):
    before, after = steps["language_id"]
    assert all(doc.lang and any(map(str.isalpha, doc.text)) for doc in after)
    assert Counter(doc for doc in before if doc.lang and len(doc.text) > 40) <= Counter(
        after
    )


def test_near_dedup_keeps_one_document_per_group(steps):
    before, after = steps["near_dedup"]
    assert {doc.doc_id for doc in after} == {
        group_id for *_, group_id in reference_duplicate_groups([d[:2] for d in before])
    }
    assert len({doc.text for doc in after}) == len(after)
    assert set(after) < set(before)


def test_substring_dedup_removes_repeated_passages_and_preserves_clean_documents(steps):
    before, after = steps["substring_dedup"]
    expected = list(reference_deduplicated_words([doc[:2] for doc in before], 50))
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert Counter((doc.doc_id, *split_words(doc.text)) for doc in after) == Counter(
        (doc_id, *remaining_words)
        for doc_id, *_, remaining_words in expected
        if remaining_words
    )
    clean_texts = {
        doc.text
        for doc, (*_, n_removed, _) in zip(before, expected, strict=True)
        if not n_removed
    }
    assert clean_texts <= {doc.text for doc in after}
    assert all(doc.n_chars == len(doc.text) for doc in after)


def test_source_mix_meets_targets(spark, steps):
    before, after = steps["source_mix"]
    usage = (
        plan_mix(table(spark, DOCUMENTS.schema, before), (5, 2, 1)).usage().collect()
    )
    assert_meets_targets(usage, [(doc.doc_id, doc.text, doc.source) for doc in before])
    planned_words, actual_words = Counter(), Counter()
    for row in usage:
        planned_words[row.source, row.doc_id] += round_to_whole_documents(row)
    for doc in after:
        actual_words[doc.source, doc.doc_id] += len(split_words(doc.text))
    assert actual_words == planned_words


def test_source_mix_does_not_split_documents(steps):
    before, after = steps["source_mix"]
    assert set(after) <= set(before)


def test_byte_bpe_encodes_every_document_copy(spark, steps):
    before, after = steps["byte_bpe"]
    encode = build_reference_encoder(
        ByteVocabulary.read(spark, resolve_tokenizer_path(BYTE_RANKS_FILE))
    )
    expected = Counter((doc.doc_id, *encode(doc.text)) for doc in before)
    assert Counter((row.doc_id, *row.ids) for row in after) == expected


def test_language_id_without_labels_drops_only_documents_without_letters(spark):
    docs = table(
        spark, DOCUMENTS.schema, [(1, "text", None, None, 4), (2, "12", None, None, 2)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [doc.doc_id for doc in filtered_df.collect()] == [1]


def test_empty_input_returns_empty_result(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS.schema, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

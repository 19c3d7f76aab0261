"""Test language identification against a substring-search reference parser and on held-out data."""

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledger_risk.llm.language import (
    BLOCK_CHARS,
    LanguageModel,
    SuffixAutomaton,
    identify_language,
    filter_by_language_score,
    learn_languages,
)
from ledger_risk.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_records, table

LABELLED_SCHEMA = "text string, lang string"


def reference_phrases(text, reference):
    num_phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@given(st.text("012", max_size=80), st.text("0123", min_size=1, max_size=80))
def test_suffix_automaton_finds_longest_matches(reference, text):
    automaton = SuffixAutomaton([int(symbol) for symbol in reference], 4)
    column = np.array([[int(symbol)] for symbol in text])
    assert automaton.count_phrases(column).tolist() == [
        reference_phrases(text, reference)
    ]


def test_scores_match_phrase_counts_of_normalised_text(spark):
    rng = random.Random(5)

    def generate_text(num_words):
        return " ".join("".join(rng.choices("abé", k=4)) for _ in range(num_words))

    references = {"x": f" {generate_text(100)} ", "y": f" {generate_text(130)} "}
    texts = [generate_text(num_words) for num_words in (1, 5, 102, 103, 400)]
    rows = enumerate(text.upper().replace(" ", ", 7 ") for text in texts)
    for row in identify_language(
        documents(spark, rows), LanguageModel(references)
    ).collect():
        text = f" {texts[row.doc_id]} "
        blocks = [text[n : n + BLOCK_CHARS] for n in range(0, len(text), BLOCK_CHARS)]
        costs = {
            name: math.log2(len(reference) + 256)
            for name, reference in references.items()
        }
        bits = {
            n: costs[n] * sum(reference_phrases(b, references[n]) for b in blocks)
            for n in costs
        }
        margin = abs(bits["x"] - bits["y"]) / (sum(costs.values()) / 2)
        assert row.lang_pred == min(bits, key=bits.get)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    results = predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in results if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_edge_case_rows(spark):
    train_rows = [("the same text", "en")] * 2 + [("日本語のテキスト", "ja")]
    train_rows += [(None, "xx"), ("123", "xx"), ("no language", None)]
    model = learn_languages(
        add_conflicting_columns(table(spark, LABELLED_SCHEMA, train_rows), "draw")
    )
    assert model.references == {"en": " the same text ", "ja": " 日本語のテキスト "}

    mixed_text = "the same " * 100 + "日本語のテキスト " * 500
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, mixed_text)], "score")
    results = collect_records(identify_language(docs, model))
    assert preserves_conflicting_columns(results)
    for row in results:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter
        assert 0.5 <= row["score"] <= 1 if has_letter else row["score"] == 0
    assert results[-1]["lang_pred"] == "ja"
    assert filter_by_language_score(docs, model).count() == len(results) - 4


def test_ties_are_broken_alphabetically(spark):
    model = learn_languages(
        table(spark, LABELLED_SCHEMA, [("same", name) for name in "cab"])
    )
    docs = documents(spark, [(1, "same")])
    row = identify_language(docs, model).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(1 / 3))
    assert filter_by_language_score(docs, model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    train_df = table(spark, LABELLED_SCHEMA, [("ab" * n, "en") for n in range(1, 60)])
    model, repartitioned_model = (
        learn_languages(df, 5, 40) for df in (train_df, train_df.repartition(3))
    )
    assert model == repartitioned_model
    assert len(model.references["en"]) == 40


def test_empty_inputs(spark):
    model = learn_languages(table(spark, LABELLED_SCHEMA, []))
    assert identify_language(documents(spark, []), model).isEmpty()
    assert (
        identify_language(documents(spark, [(1, "text")]), model).first().lang_pred
        == "und"
    )

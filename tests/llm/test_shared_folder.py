"""Tests that corpus jobs clean up their intermediate tables in the shared folder."""

import pytest

import corpus_pipeline
from ledger_risk.llm import queries
from tests.support import list_spool_folders


@pytest.mark.parametrize(
    "job, tables_read",
    [
        (queries.predicted_languages, 0),
        (queries.toxicity_scores, 0),
        (queries.near_duplicates, 1),
        (queries.repeated_passages, 1),
        (queries.similar_embeddings, 1),
        (queries.source_mix, 1),
        (corpus_pipeline.run, 1),
    ],
)
def test_keeps_only_intermediate_tables_read_by_result(
    spark, tiny_dir, job, tables_read
):
    existing_folders = list_spool_folders(spark)
    result = job(spark, tiny_dir)
    assert len(list_spool_folders(spark) - existing_folders) == tables_read
    assert result.collect()

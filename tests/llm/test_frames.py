"""Test the query plans produced by the shared DataFrame helpers."""

from ledger_risk.llm.batches import as_bytes, apply_arrow_udf
from ledger_risk.llm.frames import (
    document_key,
    select_documents_by_key,
    materialize,
    expand_struct,
)
from tests.llm.support import documents
from tests.support import physical_plan


def test_select_documents_by_key_shuffles_each_side_once(spark, as_if_huge):
    docs = materialize(documents(spark, [(1, "a"), (2, "b")]))
    selected = select_documents_by_key(
        docs, materialize(docs.select(document_key().alias("key")))
    )
    assert physical_plan(selected).count("Exchange") == 2


def test_filter_on_computed_field_does_not_reevaluate_udf(spark):
    sizes = apply_arrow_udf(
        lambda texts: [list(map(len, as_bytes(texts)))], "size long", "text"
    )
    filtered = expand_struct(documents(spark, [(1, "a"), (2, "bb")]), sizes).where(
        "size > 1"
    )
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
    assert [row.doc_id for row in filtered.collect()] == [2]


def test_keys_distinguish_many_documents_with_null_ids(spark):
    docs = spark.range(300_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert (
        select_documents_by_key(
            docs, docs.select(document_key().alias("key")).distinct()
        ).count()
        == 300_000
    )

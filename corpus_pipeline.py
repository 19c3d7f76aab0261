"""Turn raw documents into a tokenised training mix: ``python corpus_pipeline.py INPUT OUTPUT``.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.llm import byte_bpe, language, mixing, passages, simhash
from ledger_risk.llm.frames import materialize
from ledger_risk.llm.queries import SOURCE_WEIGHTS
from ledger_risk.llm.tables import BYTE_RANKS_FILE, DOCUMENTS, resolve_tokenizer_path
from ledger_risk.runtime import build_session, delete_spools, self_cleaning
from ledger_risk.sources.outputs import Output

_COLUMNS = DOCUMENTS.schema.names


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language, and fill in missing languages.

    The language model is trained on the documents that have a language label. If none are
    labelled, only documents with no letters are dropped.
    """
    model = language.learn_languages(docs)
    if not model.references:
        return docs.where(language.has_letter("text")).select(_COLUMNS)
    filtered_df = language.filter_by_language_score(docs, model)
    return filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        _COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates: the document with the smallest id."""
    return simhash.drop_near_duplicates(docs.select(_COLUMNS)).select(_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents emptied by this."""
    deduped_df = passages.remove_repeated_passages(docs.select(_COLUMNS))
    return _with_char_count(deduped_df.where("n_removed = 0 OR n_removed < n_words"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, in schedule order.

    Upsampled documents keep their ids. Documents with no words are never sampled. The order follows
    the stored file names; ``Mix.apply`` exposes it as columns for loaders that depend on it.
    """
    docs = docs.select(_COLUMNS)
    return _with_char_count(mixing.plan_mix(docs, SOURCE_WEIGHTS).apply(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE token ids. Null or empty text produces no ids."""
    vocabulary = byte_bpe.ByteVocabulary.read(
        spark, resolve_tokenizer_path(BYTE_RANKS_FILE)
    )
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id", "lang", "source", "n_tokens", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    docs = _run_and_materialize(first_stage, DOCUMENTS.read(spark, sf_dir), sf_dir)
    for stage in middle_stages:
        previous_docs = docs
        docs = _run_and_materialize(stage, docs, sf_dir)
        delete_spools(previous_docs)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on a data directory and publish the token ids."""
    parser = argparse.ArgumentParser(
        description="Turn documents into token ids for training."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="where to publish the table of token ids")
    args = parser.parse_args()
    with build_session() as spark:
        Output(spark, args.output).replace_table(run(spark, args.input))


@self_cleaning
def _run_and_materialize(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize(stage(docs.sparkSession, docs, sf_dir))


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(_COLUMNS)


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_risk.llm import (
    byte_bpe,
    fingerprints,
    language,
    main_text,
    mixing,
    passages,
    simhash,
    token_counts,
    toxicity,
    vector_search,
)
from ledger_risk.llm.tables import (
    BYTE_RANKS_FILE,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    PIECES_FILE,
    resolve_tokenizer_path,
)

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# (number of folds, fold held out from training). Documents are assigned to folds by id.
LANGUAGE_FOLDS = (4, 2)
TOXICITY_FOLDS = (5, 0)


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, to store and later diff against a new version's."""
    docs = DOCUMENTS.read(spark, data_dir)
    return docs.select("doc_id", fingerprints.fingerprint("text").alias("fingerprint"))


def similar_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Search for each query vector's top 20 neighbours by inner product.

    The query vectors are those whose id is a multiple of ``query_every``.
    """
    vectors = EMBEDDINGS.read(spark, data_dir)
    return vector_search.nearest_vectors(
        vectors.where(F.col("vec_id") % query_every == 0), vectors
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier documents and hash the remaining text."""
    deduplicated = passages.remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    kept_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four of the five folds."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = is_held_out(*TOXICITY_FOLDS)
    model = toxicity.learn_toxicity(docs, LABELS.read(spark, data_dir).where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of the four folds."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = is_held_out(*LANGUAGE_FOLDS)
    predictions = language.identify_language(
        docs, language.learn_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a weighted source mix the same size as the corpus."""
    return mixing.plan_mix(DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS).usage()


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.ByteVocabulary.read(
        spark, resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.round_trip(DOCUMENTS.read(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article of each web page as plain text."""
    articles = main_text.extract_main_text(PAGES.read(spark, data_dir))
    return articles.select("page_id", "url", "text", "n_chars")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under unigram segmentation."""
    model_path = resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)
    vocabulary = token_counts.UnigramVocabulary.read(spark, model_path)
    docs_with_counts = token_counts.count_tokens(
        DOCUMENTS.read(spark, data_dir), vocabulary
    )
    return docs_with_counts.select("doc_id", "source", "n_tokens")

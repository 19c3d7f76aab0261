"""Corpus input table definitions and tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql.types import ArrayType, FloatType

from ledger_risk.schemas import BIGINT, INT, STRING, build_schema
from ledger_risk.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    build_schema(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    ),
)
LABELS = InputTable("labels", build_schema(doc_id=BIGINT, toxic=INT))
PAGES = InputTable("pages", build_schema(page_id=BIGINT, url=STRING, html=STRING))
EMBEDDINGS = InputTable(
    "embeddings", build_schema(vec_id=BIGINT, embedding=ArrayType(FloatType()))
)

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir``, which defaults to the local ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"

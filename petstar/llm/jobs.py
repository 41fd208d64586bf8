"""Jobs over the text tables of a data folder: each takes (spark, data_dir) and returns a DataFrame.

Tokenizer files are read from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.llm import (
    compression_rules,
    exact_copies,
    html_text,
    near_copies,
    near_vectors,
    packing,
    pieces,
    quality,
    repeated_passages,
    token_alignment,
    token_files,
)
from petstar.llm.scratch import stored
from petstar.llm.tokens import token_lengths
from petstar.session import checkpoint_dir
from petstar.sources.tables import read_table


def word_tokenizer() -> str:
    """The tokenizer file whose ids the token files and batches hold."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with its text."""
    return exact_copies.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of documents with nearly the same text."""
    return near_copies.near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, its number of near duplicates and the group that they form."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words belong to passages that an earlier document has, and a digest of the rest."""
    return repeated_passages.passage_report(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(read_table(spark, data_dir, "pages"))


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in batches of similar token counts."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Batches of ``docs`` by the token counts of their texts."""
    return packing.length_batches(stored(token_lengths(docs, word_tokenizer()), "token-lengths"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum in token files that this job writes and reads back."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, word_tokenizer(), end_id=1)
    return token_files.token_digests(token_files.read_tokens(spark, path))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, with the digest of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    return pieces.decode_texts(encoded, model).select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, what the rules on words, repetition and compression find, and whether it is kept."""
    return compression_rules.apply_rules(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how the tokens of a byte-level and of a SentencePiece vocabulary overlap."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.alignment_report(read_table(spark, data_dir, "documents"), *paths)

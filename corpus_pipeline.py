"""From raw documents to training batches: filter, deduplicate at three grains, pack.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before kept, and returns the documents that stay with their columns; the last
returns batches. A run writes every stage as a Parquet table in the checkpoint
folder, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.llm import exact_copies, jobs, near_copies, quality, repeated_passages
from petstar.llm.scratch import stored
from petstar.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality.good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return _kept(docs, exact_copies.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of nearly the same text."""
    return _kept(docs, near_copies.near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each passage of 50 words or more only where it stands first."""
    return repeated_passages.remove_repeated_passages(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Batches of documents of similar length."""
    return jobs.pack_documents(docs)


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the documents that the decisions (doc_id, kept) drop."""
    dropped = stored(decisions.where(~decisions["kept"]).select("doc_id").distinct(), "dropped-documents")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("batches", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

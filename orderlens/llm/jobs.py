"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (
    archive,
    jaccard,
    mixing,
    packing,
    pieces,
    pii,
    quality_lines,
    repeats,
    resampling,
    sharding,
    topk,
)
from orderlens.llm.storage import read_table


def assess_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether line-first cleaning keeps it."""
    return quality_lines.quality_report(read_table(spark, folder, "documents"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot among 16 shards by rendezvous hashing."""
    return sharding.shard_report(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes of every document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into a content-addressed archive and describe each record read back."""
    return archive.archive_report(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding against all others."""
    return topk.nearest(read_table(spark, folder, "embeddings"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest of the base spans."""
    return pii.pii_report(read_table(spark, folder, "documents"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that start anywhere else too."""
    return repeats.removal_report(read_table(spark, folder, "documents"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.similarity_report(read_table(spark, folder, "documents"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048; TOKENIZER_DIR names the vocabulary's folder."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read_table(spark, folder, "documents"), rank_file)


def draw_target_like(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words resemble the benchmark texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids and back; TOKENIZER_DIR names the vocabulary's folder."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.round_trip_report(read_table(spark, folder, "documents"), model_file)

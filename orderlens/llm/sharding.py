"""Rendezvous hashing of stable record keys over weighted shards.

Every record scores each shard by a hash of its key and the shard's number and
goes to the best one.  A shard that is added only wins records for itself, so no
record moves between the others.  Scores are -ln(u) / weight with u uniform,
which gives every shard keys in proportion to its weight.

Equal keys share a shard; null is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.numbering import number_within, with_places


def _score(key: Sequence[str], shard: int, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(*key, F.lit(shard)), 11)
    return -F.ln((bits + 0.5) / float(2**53)) / float(weight)


def shard_of(key: Sequence[str], weights: Sequence[float]) -> Column:
    """The shard, from 0, that a record's key columns choose among ``len(weights)``."""
    scored = [F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.least(*scored) if len(scored) > 1 else scored[0])["shard"]


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place every document into equal shards and number each shard's rows.

    Per document: doc_id, size (UTF-8 bytes plus one), text_crc32, law, shard,
    slot (gapless within the shard) and grown_shard, its place if there were one
    more shard.  Null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(["doc_id"], [1.0] * shards).alias("shard"),
        shard_of(["doc_id"], [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_within(with_places(placed, "shard-rows"), "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def shard_documents(docs: DataFrame, key: Sequence[str], weights: Sequence[float], out: str = "shard") -> DataFrame:
    """Add column ``out``, the shard of each row's key among weighted shards."""
    return docs.withColumn(out, shard_of(key, weights))

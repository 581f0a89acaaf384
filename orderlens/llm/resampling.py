"""Importance resampling: draw the documents that look most like a target collection.

Every run of words is a feature, hashed into one of ``buckets`` by its CRC-32.  A
bucket's gain is the logarithm of how much more often the target uses it than the
corpus does; a document's weight is the sum over its features.  Gumbel noise fixed
by the document's id turns the highest scores into a draw without replacement.

The checksums of all features of a chunk are computed at once.  CRC-32 is linear:
a byte adds a value that depends only on itself and on its distance from the end of
the feature, so a table of these values is looked up and combined by exclusive or
over each span; what the start value adds depends on the length alone.  Spans
longer than the table are cut into blocks that are folded one into the next.

Null and empty texts have no features and weight 0; they and all texts with fewer
than ``min_words`` words are never drawn.  Repeated rows are drawn each on its own.
A null id counts as the empty text in the noise and comes first among equal scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.ranking import POSITION, TOTAL, global_positions
from orderlens.llm.bytehash import byte_chunks
from orderlens.llm.bytewords import joined, span_places, word_spans
from orderlens.llm.storage import materialize

BLOCK = 64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# Digits, lower-case letters and every byte of a character beyond ASCII.
SOLID = np.zeros(256, dtype=bool)
SOLID[[*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def _position_table() -> tuple[np.ndarray, np.ndarray]:
    """What byte b adds at distance d from the end, as [d, b], and the checksum of n zero bytes."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32)
    table = [[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)]
    return np.array(table, dtype=np.uint32) ^ zeros[1:, None], zeros


TABLE, ZEROS = _position_table()


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """The checksum of as many zero bytes as each span has."""
    constants = ZEROS[np.minimum(lengths, BLOCK)]
    long = lengths > BLOCK
    if long.any():
        distinct, at = np.unique(lengths[long], return_inverse=True)
        constants[long] = np.array([zlib.crc32(bytes(int(n))) for n in distinct], dtype=np.uint32)[at]
    return constants


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of at least one byte; spans may overlap."""
    if not len(starts):
        return np.empty(0, dtype=np.uint32)
    blocks = -(-(ends - starts) // BLOCK)
    first = np.cumsum(blocks) - blocks
    # The first block of a span is the short one, so that all others end a whole block later.
    later = np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum())
    block_ends = np.repeat(ends, blocks) - BLOCK * later
    block_starts = np.maximum(np.repeat(starts, blocks), block_ends - BLOCK)
    places = span_places(block_starts, block_ends)
    lengths = block_ends - block_starts
    adds = TABLE[np.repeat(block_ends - 1, lengths) - places, data[places]]
    parts = np.bitwise_xor.reduceat(adds, np.cumsum(lengths) - lengths)
    folded = parts[first]
    open_spans = np.flatnonzero(blocks > 1)
    step = 1
    while len(open_spans):
        state = folded[open_spans]
        # A checksum followed by a block acts like four bytes at the block's start.
        for byte in range(4):
            shifted = TABLE[BLOCK - 1 - byte, (state >> np.uint32(8 * byte)) & np.uint32(255)]
            moved = shifted if byte == 0 else moved ^ shifted
        folded[open_spans] = moved ^ parts[first[open_spans] + step]
        step += 1
        open_spans = open_spans[blocks[open_spans] > step]
    return folded ^ _length_constants(ends - starts)


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk: first row, rows, the row of every word, and row and bucket of every feature."""
    for first, offsets, data in byte_chunks(texts):
        data = LOWER[data]
        docs, starts, ends = word_spans(SOLID[data], offsets)
        words, starts, ends = joined(data, starts, ends)
        owners, found = [], []
        for size in range(1, longest + 1):
            same = docs[size - 1 :] == docs[: max(len(docs) - size + 1, 0)]
            at = np.flatnonzero(same)
            owners.append(docs[at])
            found.append(crc32_of_spans(words, starts[at], ends[at + size - 1]) % np.uint32(buckets))
        yield first, len(offsets) - 1, docs, np.concatenate(owners), np.concatenate(found)


def bucket_counts(texts: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for *_, found in _features(batch.column(0), longest, buckets):
                totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.collect():  # one row per bucket at most
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source frequency, one added to every count."""
    size = len(source)
    all_source, all_target = float(source.sum() + size), float(target.sum() + size)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def _weigh(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: doc_id, number of words, number of features and weight of each text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((3, len(batch)), dtype=np.int64)
            for first, rows, words, owners, found in _features(batch.column("text"), longest, len(gains)):
                part = slice(first, first + rows)
                totals[0, part] = np.bincount(words, minlength=rows)
                totals[1, part] = np.bincount(owners, minlength=rows)
                # Sums of whole numbers far below 2**53 are exact as doubles.
                totals[2, part] = np.bincount(owners, weights=gains[found], minlength=rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, totals)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return weigh


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and its rank in the draw, null if not drawn.

    ``docs`` has doc_id and text, ``target`` a text column.  Of the N documents with
    ``min_words`` words the best floor(percent * N / 100) are drawn, ties to the
    smaller id.  The ranks come from ranges of the scores numbered side by side.
    """
    gains = bucket_gains(bucket_counts(docs, "text", longest, buckets), bucket_counts(target, "text", longest, buckets))
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")
    fit = F.col("n_words") >= min_words
    placed = global_positions(scored.where(fit), [F.desc("score"), F.asc("doc_id")])
    rank = F.when(F.col(POSITION) <= F.floor(F.col(TOTAL) * percent / 100), F.col(POSITION))
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank"))
    return placed.select(*columns, rank.alias("rank")).unionByName(undrawn)

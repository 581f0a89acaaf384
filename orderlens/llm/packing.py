"""Pack tokenized documents into fixed-length sequences by cutting-stock column generation.

Documents are cut every ``CAPACITY`` tokens; what remains of each is a piece that
has to share a sequence.  Pieces are counted by length in steps of ``STEP`` tokens,
so the problem has the same bounded size for any corpus.  A linear program over
patterns of lengths that fit one sequence is solved by column generation: a
knapsack by dynamic programming finds the pattern that would help most at the
present prices until none does.  Rounded down, the patterns are filled with the
pieces of each length in the order of their numbers; the few left over are packed
first-fit.

Null text is empty and yields the end mark alone.  Repeated rows and ids are packed
as they come.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.llm.numbering import number_within, with_places

CAPACITY = 2048
STEP = 8
END_ID = 1
# How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@functools.lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file's content; its end-of-text mark has the next free id."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def column_generation(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row, counts by length) and how often to use each, not rounded.

    ``demand[i]`` pieces have length i + 1.  Every step meets all demand exactly, so
    stopping early, should rounding errors ever keep prices moving, costs only room.
    """
    lengths = np.flatnonzero(demand) + 1
    patterns = np.diag(capacity // lengths).astype(float)
    inverse = np.diag(1.0 / (capacity // lengths))
    used = inverse @ demand[lengths - 1]
    full = np.zeros((len(lengths), capacity))
    for _ in range(100 * len(lengths)):
        prices = np.zeros(capacity + 1)
        prices[lengths] = inverse.sum(axis=0)
        best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
        for room in range(1, capacity + 1):
            worth = prices[1 : room + 1] + best[room - 1 :: -1]
            choice[room] = worth.argmax() + 1
            best[room] = worth[choice[room] - 1]
        if best[capacity] <= 1 + 1e-7:
            break
        pattern, room = np.zeros(capacity + 1), capacity
        while room and best[room] > 0:
            pattern[choice[room]] += prices[choice[room]] > 0
            room -= choice[room]
        pattern = pattern[lengths]
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        patterns[leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        used = np.maximum(used - change * ratio[leaving], 0)
        used[leaving] = ratio[leaving]
    full[:, lengths - 1] = patterns
    return full.astype(int), used


def first_fit(demand: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Fill one sequence after another with the longest pieces that still fit."""
    left, bins = demand.copy(), []
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        while room and left[:room].any():
            length = int(np.flatnonzero(left[:room])[-1]) + 1
            count = min(left[length - 1], room // length)
            pattern[length - 1] += count
            left[length - 1] -= count
            room -= count * length
        bins.append(pattern)
    return bins


def plan_sequences(demand: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where the numbered pieces of each length go.

    Rows: length, first (piece number from which the row holds), each (pieces of this
    length in one sequence) and sequence (the first one to fill).
    """
    patterns, used = column_generation(demand, capacity)
    times = np.floor(used + 1e-6).astype(np.int64)
    while (over := (times @ patterns) > demand).any():  # only if rounding errors lifted a count
        times[np.flatnonzero((patterns[:, over] > 0).any(axis=1) & (times > 0))[0]] -= 1
    chosen = [(p, t) for p, t in zip(patterns, times, strict=True) if t]
    chosen += [(p, 1) for p in first_fit(demand - times @ patterns, capacity)]
    rows, numbered, sequence = [], np.zeros(capacity, dtype=np.int64), 0
    for pattern, count in chosen:
        for at in np.flatnonzero(pattern):
            rows.append((at + 1, numbered[at], pattern[at], sequence))
            numbered[at] += pattern[at] * count
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence"], dtype="int64").sort_values(
        ["length", "first"], ignore_index=True
    )


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, steps long"


def token_pieces(docs: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize every text, add the end mark and cut it every ``CAPACITY`` tokens."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoding(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")
                for start in range(0, len(ids), CAPACITY):
                    part = ids[start : start + CAPACITY]
                    rows.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids), -(-len(part) // STEP)))
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "steps"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    pieces = with_places(token_pieces(docs, rank_file), "pieces")
    demand = np.zeros(CAPACITY // STEP, dtype=np.int64)
    for steps, count in pieces.groupBy("steps").count().collect():  # at most CAPACITY / STEP rows
        demand[steps - 1] = count
    plan = plan_sequences(demand, CAPACITY // STEP)
    places = plan["length"].to_numpy() * (1 << 48) + plan["first"].to_numpy()

    @F.pandas_udf(LongType())
    def sequence(steps: pd.Series, number: pd.Series) -> pd.Series:
        row = plan.iloc[np.searchsorted(places, steps.to_numpy() * (1 << 48) + number.to_numpy(), side="right") - 1]
        return pd.Series(row["sequence"].to_numpy() + (number.to_numpy() - row["first"].to_numpy()) // row["each"].to_numpy())

    before = Window.partitionBy("sequence_id").orderBy("steps", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (
        number_within(pieces, "steps", "number")
        .withColumn("sequence_id", sequence("steps", "number"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )

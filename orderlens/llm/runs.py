"""Find passages in which the same words come again and again, and collapse them.

A run is a longest stretch of words that repeats with a period.  It holds squares,
two equal halves side by side.  Every completed block of 2**k words becomes a
catcher: it waits for itself to come again 2 * 2**k - 1 to 4 * 2**k - 2 words later.
Each square has a catcher in its first half, whatever its length, and each word
appended belongs to a bounded number of waiting catchers per k.  When a catcher is
met again, the suffixes before and the words behind both places are compared for as
long as they agree; if that makes a square, it merges with others of its period.
The texts of a chunk are at hand as a whole, so the catchers of one k advance
together, as comparisons of whole arrays.

Words are compared by 64-bit hashes.  Null and blank texts have no words and no
runs.  Ids pass through, whether null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bytehash import BASE, PrefixHashes, byte_chunks, scramble
from orderlens.llm.bytewords import joined, word_spans

SOLID = np.ones(256, dtype=bool)
SOLID[[0x20, *range(0x09, 0x0E)]] = False


class Catchers:
    """The squares of a sequence of values, found block size by block size."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.hashes = PrefixHashes(np.arange(self.size), scramble(values + np.uint64(BASE)))

    def _windows(self, block: int) -> np.ndarray:
        """The hash of the block that starts at each place; past the end, values that equal nothing."""
        starts = np.arange(self.size - block + 1)
        beyond = scramble(np.arange(5 * block, dtype=np.uint64) + np.uint64(BASE))
        return np.concatenate([self.hashes.of(starts, starts + block), beyond])

    def _extend(self, at: np.ndarray, periods: np.ndarray, block: int, ahead: bool) -> np.ndarray:
        """How many words, fewer than a block, agree with those a period later, from ``at`` on or before it."""
        agreed = np.zeros(len(at), dtype=np.int64)
        step = block // 2
        while step:
            starts = at + agreed if ahead else at - agreed - step
            inside = np.flatnonzero((starts >= 0) & (starts + periods + step <= self.size))
            first, second = starts[inside], starts[inside] + periods[inside]
            same = self.hashes.of(first, first + step) == self.hashes.of(second, second + step)
            agreed[inside[same]] += step
            step //= 2
        return agreed

    def squares(self, block: int, least: int, times: int) -> np.ndarray:
        """Start, length and period of the stretches that catchers of one size find, as columns.

        Only stretches of ``least`` words and ``times`` periods are extended and kept.
        """
        windows = self._windows(block)
        count = self.size // block
        later = sliding_window_view(windows[2 * block - 1 :], 2 * block)[::block][:count]
        caught, periods = np.nonzero(later == windows[::block][:count, None])
        order = np.lexsort((caught, periods))
        caught, periods = caught[order], periods[order] + 2 * block - 1
        new = np.ones(len(caught), dtype=bool)
        new[1:] = (caught[1:] != caught[:-1] + 1) | (periods[1:] != periods[:-1])
        first = np.flatnonzero(new)
        blocks = np.diff(np.append(first, len(caught)))
        caught, periods = caught[first], periods[first]
        wanted = np.maximum(least, times * periods)
        longest = (blocks + 2) * block - 2 + periods
        open_ = longest >= wanted
        starts, periods, wanted = caught[open_] * block, periods[open_], wanted[open_]
        ends = starts + blocks[open_] * block
        starts, ends = (
            starts - self._extend(starts, periods, block, ahead=False),
            ends + self._extend(ends, periods, block, ahead=True),
        )
        lengths = ends - starts + periods
        return np.stack([starts, lengths, periods], axis=1)[lengths >= wanted]


def find_runs(docs: np.ndarray, words: np.ndarray, least: int = 6, times: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Document and (start, length, smallest period) of every run, in that order.

    ``docs`` is the ascending document number of each word, ``words`` the words' hashes.
    Runs have ``least`` words and ``times`` periods; starts count from the document's
    first word.  ``times`` is 2 or more.
    """
    if not len(docs):
        return np.empty(0, dtype=np.int64), np.empty((0, 3), dtype=np.int64)
    begins = np.flatnonzero(np.diff(docs, prepend=-1))
    counts = np.diff(begins, append=len(docs))
    # A value of its own between neighbours keeps squares inside one document.
    number = np.repeat(np.arange(len(begins)), counts)
    values = scramble(np.arange(len(docs) + len(begins), dtype=np.uint64) ^ np.uint64(0xA5A5 << 40))
    values[np.arange(len(docs)) + number] = words
    catchers, found, block = Catchers(values), [], 1
    while times * (2 * block - 1) <= counts.max():
        found.append(catchers.squares(block, least, times))
        block *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run is also found at multiples of its period: squares of squares.
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    firsts = begins + np.arange(len(begins))
    owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    runs[:, 0] -= firsts[owner]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], owner))]
    return docs[begins[np.sort(owner)]], runs


def _collapse(least: int, times: int):
    """Arrow function: doc_id, runs and text without the repeats of each run."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in byte_chunks(batch.column("text")):
                rows = len(offsets) - 1
                docs, starts, ends = word_spans(SOLID[data], offsets)
                owner, runs = find_runs(docs, PrefixHashes(data).of(starts, ends), least, times)
                begins = np.searchsorted(docs, owner) + runs[:, 0]
                depth = np.zeros(len(docs) + 1, dtype=np.int64)
                np.add.at(depth, begins + runs[:, 2], 1)
                np.add.at(depth, begins + runs[:, 1], -1)
                kept = np.cumsum(depth[:-1]) == 0
                text, _, new_ends = joined(data, starts[kept], ends[kept])
                after = np.searchsorted(docs[kept], np.arange(rows + 1))
                borders = np.append(0, new_ends + 1)[after]
                # Each text ends before the blank behind its last word.
                solid = np.ones(borders[-1], dtype=bool)
                solid[borders[1:][np.diff(borders) > 0] - 1] = False
                sizes = np.diff(borders)
                texts = pa.LargeStringArray.from_buffers(
                    rows,
                    pa.py_buffer(np.append(0, np.cumsum(sizes - (sizes > 0))).astype(np.int64)),
                    pa.py_buffer(text[: borders[-1]][solid]),
                )
                fields = dict(zip(("start", "length", "period"), map(pa.array, runs.T.copy()), strict=True))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays(list(fields.values()), names=list(fields)),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, rows), lists, texts.cast(pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return collapse


def collapse_runs(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Per document: doc_id, its runs by start and period, and its words without the repeats.

    Of each run the first period stays, unless another run drops it; the words left
    are joined by one blank.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(least, times),
        "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def runs_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most periods, and digests of runs and collapsed text."""
    # Quotients of whole numbers this small are equal as doubles only if they are equal.
    best = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("before"), (-r["period"]).alias("short"), r.alias("run")),
        )
    )["run"]
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return (
        collapse_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            *(F.col("best").getField(name).alias(name) for name in ("start", "length", "period")),
            F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )

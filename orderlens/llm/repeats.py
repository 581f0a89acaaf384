"""Remove every byte covered by a long string that also starts anywhere else.

A string of ``LENGTH`` bytes is found through its anchor: of all its substrings of
``ANCHOR`` bytes, the one with the least hash.  Equal strings have equal anchors at
the same place, so only strings with a common anchor are compared.  Consecutive
strings share an anchor and form a run, about 70 strings long.  Prefix polynomial
hashes give the hash of any substring at once:

1. A run whose anchor occurs once holds no repeat.  Runs that are equal as a whole
   are repeats from end to end.
2. Runs with a common anchor that differ somewhere are halved towards the point
   where their common extension ends: blocks of neighbouring strings first, then
   single strings.  Blocks without a common core are dropped, equal blocks are
   repeats.

All comparisons are aggregates by hash with map-side combination, so a passage in
a third of all documents loads no single task.  Texts are identified by a 64-bit
hash and their length, strings by the hashes of their anchor and content.

Null text is empty; equal texts, repeated rows and repeated ids are all judged by
their content.  Matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from orderlens.llm.bytehash import CHUNK_BYTES, PrefixHashes, byte_chunks
from orderlens.llm.storage import broadcast_if_small, materialize

LENGTH = 200
ANCHOR = 64
BLOCK = 8
EMPTY_SHA = hashlib.sha256(b"").hexdigest()


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor: start, strings, anchor's place in the first one, two hashes.

    ``ends`` holds for every byte the end of its text.
    """
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(at, at + ANCHOR)
    place_bits = np.uint64(CHUNK_BYTES - 1)
    least = (anchors & ~place_bits) | at.astype(np.uint64)
    width, strings = 1, len(data) - LENGTH + 1
    while width * 2 <= LENGTH - ANCHOR + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - ANCHOR + 1 - width
    least = np.minimum(least[:strings], least[rest : rest + strings])
    place = (least & place_bits).astype(np.int64)
    inside = np.arange(strings) + LENGTH <= ends[:strings]
    new = np.ones(strings, dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (ends[1:strings] != ends[: strings - 1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=strings)
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    return starts, counts, place[starts] - starts, anchors[place[starts]].view(np.int64), (
        hashes.of(starts, starts + counts + LENGTH - 1).view(np.int64)
    )


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: doc_id, text_hash, n_bytes, sha256 and its runs as parallel lists."""
    for batch in batches:
        sizes, shas, found = [], [], [[], [], [], [], [], []]
        for first, offsets, data in byte_chunks(batch.column("text")):
            sizes += np.diff(offsets).tolist()
            shas += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]
            ends = np.repeat(offsets[1:], np.diff(offsets))
            for start in range(0, max(1, len(data) - LENGTH + 1), CHUNK_BYTES - LENGTH + 1):
                part = slice(start, start + CHUNK_BYTES)
                if len(data[part]) < LENGTH:
                    continue
                starts, *others = _runs(data[part], ends[part] - start)
                rows = np.searchsorted(offsets, starts + start, side="right") - 1
                for column, values in zip(found, (first + rows, starts + start - offsets[rows], *others), strict=True):
                    column.append(values)
        row, start, count, place, anchor, content = (np.concatenate([np.empty(0, np.int64), *c]) for c in found)
        lists = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
        columns = [
            batch.column("doc_id"),
            batch.column("text_hash"),
            pa.array(sizes, pa.int64()),
            pa.array(shas, pa.string()),
            *(pa.ListArray.from_arrays(lists, pa.array(c)) for c in (_pack(start, count, place), anchor, content)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_bytes", "sha256", "run", "anchor", "content"])


def _pack(start, count, place):
    """One long for a run; count and place are below 256."""
    return start * 65536 + count * 256 + place


def _start(run: Column) -> Column:
    return F.shiftright(run, 16)


def _count(run: Column) -> Column:
    return F.shiftright(run, 8).bitwiseAND(F.lit(255))


def _place(run: Column) -> Column:
    return run.bitwiseAND(F.lit(255))


def _bytes(start: Column, length: Column | int) -> Column:
    """Bytes of a run from the given place, counted from 0."""
    return F.substring("bytes", (start + 1).cast("int"), F.lit(length).cast("int"))


def _differing_repeats(cut: DataFrame) -> DataFrame:
    """Repeated strings among runs with a common anchor that differ: text_hash, covered.

    ``cut`` holds text_hash, run, anchor and the bytes of each run.  Blocks are
    counted from the anchor, so equal strings fall into equal blocks.
    """
    start, count, place = _start(F.col("run")), _count(F.col("run")), _place(F.col("run"))
    block = F.explode(
        F.sequence(F.floor(F.greatest(place - count + 1, F.lit(0)) / BLOCK), F.floor(place / BLOCK)).cast("array<int>")
    )
    placed = cut.select("*", start.alias("start"), count.alias("count"), place.alias("place"), block.alias("block"))
    first = F.greatest(F.lit(0), F.col("place") - F.col("block") * BLOCK - (BLOCK - 1)).cast("int")
    last = F.least(F.col("count") - 1, F.col("place") - F.col("block") * BLOCK).cast("int")
    ranged = placed.select("text_hash", "anchor", "bytes", "start", "place", "block", first.alias("first"), last.alias("last"))
    cored = ranged.select(
        "text_hash",
        "start",
        "first",
        "last",
        F.xxhash64("anchor", "block", _bytes(F.col("place") - F.col("block") * BLOCK, LENGTH - BLOCK + 1)).alias("core"),
        F.xxhash64(
            F.col("place") - F.col("first"), _bytes(F.col("first"), F.col("last") - F.col("first") + LENGTH)
        ).alias("span"),
        _bytes(F.col("first"), F.col("last") - F.col("first") + LENGTH).alias("bytes"),
    )
    cores = (
        cored.groupBy("core")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("span") == F.max("span")).alias("equal"))
        .where("n > 1")
        .select("core", "equal")
    )
    common = materialize(cored.join(cores, "core").drop("core", "span"), "repeat-cores")
    whole = common.where("equal").select(
        "text_hash", _covered(F.col("start") + F.col("first"), F.col("last") - F.col("first") + 1)
    )
    single = (
        common.where("not equal")
        .withColumn("at", F.explode(F.sequence("first", "last")))
        .select(
            "text_hash",
            _covered(F.col("start") + F.col("at"), F.lit(1)),
            F.xxhash64(_bytes(F.col("at") - F.col("first"), LENGTH)).alias("string"),
        )
    )
    repeated = single.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return whole.unionByName(single.join(repeated, "string").drop("string"))


def _covered(start: Column, count: Column) -> Column:
    """One long for the bytes that ``count`` repeated strings cover: first byte and length."""
    return (start * 65536 + count + (LENGTH - 1)).cast("long").alias("covered")


REMOVED = StructType().add("n_removed", LongType()).add("n_spans", LongType()).add("kept_sha256", StringType())


def keep_uncovered(text: bytes, covered: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without its covered bytes, and the number of separate runs removed."""
    steps = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(steps, covered >> 16, 1)
    np.add.at(steps, (covered >> 16) + (covered & 65535), -1)
    gone = np.cumsum(steps[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), spans


@F.pandas_udf(REMOVED)
def _removal(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
    rows = []
    for text, ranges in zip(texts, covered, strict=True):
        data = text.encode()
        kept, spans = keep_uncovered(data, np.asarray(ranges, dtype=np.int64))
        rows.append((len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=REMOVED.names)


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text, F.length(text)).alias("text_hash"), text.alias("text"))
    schema = (
        "doc_id long, text_hash long, n_bytes long, sha256 string, run array<long>, anchor array<long>, content array<long>"
    )
    texts = materialize(keyed.mapInArrow(_with_runs, schema), "repeat-runs")
    each = texts.select("text_hash", F.explode(F.arrays_zip("run", "anchor", "content")).alias("r")).select("text_hash", "r.*")

    kinds = each.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_hash", "run")).alias("one")
    )
    anchors = (
        kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")).where("total > 1")
    )
    repeated = materialize(kinds.join(anchors, "anchor"), "repeat-kinds")

    # A text with a copy goes as a whole; its runs only bear witness for others.
    copies = texts.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
    copied = materialize(copies.where("copies > 1"), "repeat-copies")
    lone = each.join(broadcast_if_small(copied.select("text_hash")), "text_hash", "left_anti")
    equal = lone.join(repeated.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "text_hash", _covered(_start(F.col("run")), _count(F.col("run")))
    )

    differing = repeated.where("kinds > 1").select("one.text_hash", F.struct("one.run", "anchor").alias("r"))
    wanted = materialize(differing.groupBy("text_hash").agg(F.collect_list("r").alias("runs")), "repeat-wanted")
    cut = (
        keyed.join(broadcast_if_small(wanted.select("text_hash")), "text_hash", "left_semi")
        .join(wanted, "text_hash")
        .select("text_hash", F.col("text").cast("binary").alias("text"), F.explode("runs").alias("r"))
        .select(
            "text_hash",
            "r.run",
            "r.anchor",
            F.substring(
                "text", (_start(F.col("r.run")) + 1).cast("int"), (_count(F.col("r.run")) + LENGTH - 1).cast("int")
            ).alias("bytes"),
        )
    )
    covered = materialize(
        equal.unionByName(_differing_repeats(cut))
        .join(broadcast_if_small(copied.select("text_hash")), "text_hash", "left_anti")
        .groupBy("text_hash")
        .agg(F.collect_set("covered").alias("covered")),
        "repeat-covered",
    )
    removed = (
        keyed.join(broadcast_if_small(covered.select("text_hash")), "text_hash", "left_semi")
        .join(covered, "text_hash")
        .select("text_hash", _removal("text", "covered").alias("removed"))
    )
    whole = F.col("copies").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return (
        texts.select("doc_id", "text_hash", "n_bytes", "sha256")
        .join(copied.select("text_hash", "copies"), "text_hash", "left")
        .join(removed, "text_hash", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("removed.n_removed", F.lit(0))).cast("long").alias("n_removed"),
            F.when(whole, 1).otherwise(F.coalesce("removed.n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(whole, EMPTY_SHA).otherwise(F.coalesce("removed.kept_sha256", "sha256")).alias("kept_sha256"),
        )
    )

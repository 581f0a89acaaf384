"""Encode and decode texts with a SentencePiece model, each distinct word once.

A blank is written as a marker in front of the word behind it.  Where no piece of
the vocabulary holds a marker after another character, no merge can reach from one
marked word into the next, so a text's pieces are those of its marked words.  Each
task keeps a table of the distinct marked words it has met, has the library segment
only new ones, and joins their ids back by position.

Null and empty texts have no ids and decode to the empty text.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.bytehash import byte_chunks
from orderlens.llm.bytewords import span_places

MARKER = "▁"
BLANK = 0x20
# The table starts anew once it holds this many words.
MOST_KEPT = 400_000


@functools.lru_cache(maxsize=1)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


class WordTable:
    """The ids of every distinct marked word met so far; words are kept without their first marker."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach over a blank")
        if [model.id_to_piece(i) for i in model.encode("a b")] != [f"{MARKER}a", f"{MARKER}b"]:
            raise ValueError("the model does not put a marker before every word")
        self.model = model
        self.forget()

    def forget(self) -> None:
        """Start anew with the marker alone, which the library never segments by itself."""
        self.known = {"": 0}
        self.ids = np.array([self.model.piece_to_id(MARKER)], dtype=np.int32)
        self.borders = np.array([0, 1])

    def _learn(self, words: list[str]) -> None:
        """Segment new words; the library puts the first marker back by itself."""
        found = self.model.encode(words, num_threads=1)
        ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        ids = np.fromiter(itertools.chain.from_iterable(found), dtype=np.int32, count=ends[-1])
        self.known.update(zip(words, itertools.count(len(self.known))))
        self.borders = np.append(self.borders, ends + len(self.ids))
        self.ids = np.append(self.ids, ids)

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chunk of texts, as the model gives them for whole texts, and the texts' borders among them.

        The texts are UTF-8 bytes with blanks for markers.
        """
        if len(self.known) > MOST_KEPT:
            self.forget()
        # A word starts behind the first blank of each run of blanks; further ones belong to it.
        border = data == BLANK
        border[1:] &= data[:-1] != BLANK
        full = offsets[:-1][np.diff(offsets) > 0]
        border[full] = False
        behind = np.flatnonzero(border)
        starts = np.sort(np.concatenate([full, behind + 1], dtype=np.int64), kind="stable")
        # A text's last blank starts an empty word just before the next text.
        shift = np.searchsorted(behind, starts)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts - shift, len(data) - len(behind))), pa.py_buffer(data[~border])
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [word for word in distinct if word not in self.known]:
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))[words.indices]
        begins, ends = self.borders[rows], self.borders[rows + 1]
        before = np.append(0, np.cumsum(ends - begins))
        counts = np.searchsorted(behind, offsets) + np.searchsorted(full, offsets)
        return self.ids[span_places(begins, ends)], before[counts]


def encode(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """doc_id and ids, the piece ids of the whole text without begin or end marks.

    With ``decode`` also ``decoded``, the text that the library makes of these ids.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = processor(model.value)
        table = WordTable(library)
        for batch in batches:
            texts = pc.replace_substring(batch.column("text"), MARKER, " ")
            for first, offsets, data in byte_chunks(texts):
                ids, borders = table.encode(offsets, data)
                columns = {
                    "doc_id": batch.column("doc_id").slice(first, len(borders) - 1),
                    "ids": pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids)),
                }
                if decode:
                    rows = (ids[start:end].tolist() for start, end in zip(borders, borders[1:]))
                    columns["decoded"] = pa.array([library.decode(row) if row else "" for row in rows], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids array<int>" + ", decoded string" * decode
    return docs.select("doc_id", "text").mapInArrow(segment, schema)


def round_trip_report(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of the ids and of the text decoded from them."""
    return encode(docs, model_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

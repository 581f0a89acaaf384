"""Words of whole Arrow text chunks as spans of bytes, found without a loop over rows."""

from __future__ import annotations

import numpy as np


def word_spans(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every run of solid bytes; no run crosses a text's border.

    ``offsets`` are the borders of the texts, from 0 to the number of bytes.
    """
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(solid))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def span_places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places of all bytes of the spans, span after span; spans may overlap."""
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with one blank after each: their bytes, and each word's new start and end."""
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    out = np.full(len(data) if not len(starts) else int(new_ends[-1]) + 1, 0x20, dtype=np.uint8)
    new_starts = new_ends - lengths
    out[span_places(new_starts, new_ends)] = data[span_places(starts, ends)]
    return out, new_starts, new_ends

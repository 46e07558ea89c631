"""Words of whole columns of texts, found on their bytes without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rivulet.llm.common import LOWER

_LOWER = np.frombuffer(LOWER, np.uint8)


def byte_set(*ranges: tuple[int, int] | int) -> np.ndarray:
    """256 flags: True for the given bytes and ranges of bytes, their ends included."""
    flags = np.zeros(256, bool)
    for r in ranges:
        low, high = r if isinstance(r, tuple) else (r, r)
        flags[low: high + 1] = True
    return flags


@dataclass
class Words:
    """The words of some texts in order: ``values[ids]``.  Text i holds the words ``first[i]`` to ``first[i + 1]``."""

    values: pa.Array  # distinct words as strings, A-Z in lower case
    ids: np.ndarray
    first: np.ndarray
    piece: np.ndarray  # number of the stretch between breaks that a word lies in; none spans two texts


def split_words(texts: pa.Array, parting: np.ndarray, breaking: np.ndarray | None = None) -> Words:
    """Words of ``texts`` between the bytes flagged in ``parting``; null has none.

    Bytes flagged in ``breaking`` part words as well, and no phrase reaches over them.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~(parting if breaking is None else parting | breaking)[raw]
    edge = np.zeros(len(raw) + 1, bool)  # where one text ends and the next begins
    edge[bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = pa.py_buffer(_LOWER[raw[inside]])
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), letters])
    coded = found.dictionary_encode()
    values = pc.cast(coded.dictionary, options=pc.CastOptions(pa.string(), allow_invalid_utf8=True))
    first = np.searchsorted(starts, bounds)
    # texts and breaks both begin a new piece
    piece = np.searchsorted(bounds, starts, "right")
    if breaking is not None:
        piece = piece + np.searchsorted(np.flatnonzero(breaking[raw]), starts)
    return Words(values, coded.indices.to_numpy().astype(np.int64), first, piece)


def portions(batch: pa.RecordBatch, column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``size`` bytes each; a longer text is a part of its own."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(lengths) - lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)

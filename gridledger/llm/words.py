"""Whole texts as arrays of words, the first step of several corpus operators.

A word is a run of bytes other than the ASCII separators (blank, tab, line feed,
vertical tab, form feed, carriage return).  All functions work on one Arrow batch
at a time, so memory depends on the batch and never on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b"\t\n\x0b\x0c\r "
_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_EMPTY, _LINE_END = pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary())
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Text bytes worked on at once; a longer single text is a chunk of its own.
CHUNK_BYTES = 2 << 20


@dataclass
class Words:
    """Words of several texts: word ``i`` is ``data[offsets[i]:offsets[i + 1]]`` with
    one blank at its end; text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def array(self) -> pa.Array:
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        )

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words, and the distinct words by number."""
        found = self.array().dictionary_encode()
        return found.indices.to_numpy(), found.dictionary


def texts_of(column: pa.Array) -> pa.Array:
    """The column with null texts as empty ones."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; ``lower`` maps A-Z to a-z first."""
    closed = pc.binary_join_element_wise(texts.cast(pa.large_binary()), _EMPTY, _LINE_END)
    ends = np.frombuffer(closed.buffers()[1], np.int64, len(closed) + 1, closed.offset * 8)
    data = np.frombuffer(closed.buffers()[2], np.uint8)[ends[0] : ends[-1]] if len(closed) else np.empty(0, np.uint8)
    blank = _IS_SEPARATOR[data]
    last = blank.copy()  # the first separator after a word
    last[1:] &= ~blank[:-1]
    last[:1] = False
    kept = last | ~blank
    bounds = np.searchsorted(np.flatnonzero(last), ends - ends[0])
    data, last = data[kept], last[kept]
    stops = np.flatnonzero(last)
    data = _LOWER[data] if lower else data
    data[stops] = 32
    return Words(data, np.concatenate([[0], stops + 1]).astype(np.int64), bounds)


def stable_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value, the same in every process."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` word hashes from each position on (positions with fewer are left out)."""
    n = max(0, len(words) - width + 1)
    found = np.zeros(n, np.uint64)
    for k in range(width):
        found *= _MIX
        found += words[k : k + n]
    found ^= found >> np.uint64(32)
    found *= _MIX
    found ^= found >> np.uint64(29)
    return found


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
        release_memory()


def release_memory() -> None:
    """Give back what Arrow keeps for later; workers stay alive between tasks, beside other processes that need it."""
    pa.default_memory_pool().release_unused()

"""Fingerprints of texts from closed syncmers.

A k-mer of bytes is a closed syncmer if the smallest hash among its inner substrings
stands at its first or last place.  That depends on the k-mer alone, so the same passage
gives the same anchors wherever it stands, and every stretch of text has some.  A
fingerprint keeps the anchors with the smallest hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.llm.words import sequence_hashes, texts_of

KMER, INNER = 20, 8
#: Anchors in a fingerprint.
ANCHORS = 64
#: Text bytes fingerprinted at once; their hashes take some fifty times as much memory.
HASHED_BYTES = 1 << 20


def anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, byte position and 32-bit hash of every anchor; a text shorter than a k-mer is one anchor."""
    cuts = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[cuts[0] : cuts[-1]].astype(np.uint64)
    cuts = cuts - cuts[0]
    inner = sequence_hashes(data, INNER)
    places = KMER - INNER + 1
    n = max(0, len(data) - KMER + 1)
    ends = np.minimum(inner[:n], inner[places - 1 : places - 1 + n])
    closed = np.ones(n, bool)
    for k in range(1, places - 1):
        closed &= ends <= inner[k : k + n]
    at = np.flatnonzero(closed)
    text = np.searchsorted(cuts, at, "right") - 1
    within = at + KMER <= cuts[text + 1]
    at, text = at[within], text[within]
    # The two ends and the middle together tell k-mers apart.
    hashes = inner[at] * np.uint64(3) + inner[at + (places - 1) // 2] * np.uint64(5) + inner[at + places - 1] * np.uint64(7)
    sizes = np.diff(cuts)
    missing = np.flatnonzero((np.bincount(text, minlength=len(texts)) == 0) & (sizes > 0))
    whole = np.array([sequence_hashes(data[cuts[i] : cuts[i + 1]], sizes[i])[0] for i in missing], np.uint64)
    text, at, hashes = (np.concatenate(x) for x in ((text, missing), (at, cuts[missing]), (hashes, whole)))
    return text, at - cuts[text], (hashes >> np.uint64(32)).astype(np.uint32)


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """:func:`fingerprint` of an Arrow array, for jobs that have their texts in Python already."""
    texts, found = texts_of(texts), []
    part = np.cumsum(pc.binary_length(texts).to_numpy()) // HASHED_BYTES
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    for a, b in zip(cuts[:-1], cuts[1:]):
        text, _, hashes = anchors(texts.slice(a, b - a))
        pairs = np.unique(text.astype(np.uint64) << np.uint64(32) | hashes)
        first = np.searchsorted(pairs, np.arange(b - a + 1, dtype=np.uint64) << np.uint64(32))
        data = pairs.astype(np.uint32).astype(">u4")
        found += [data[x : min(x + ANCHORS, y)].tobytes().hex() for x, y in zip(first[:-1].tolist(), first[1:].tolist())]
    return pa.array(found, pa.string())


def likeness_of(left: pa.Array, right: pa.Array) -> pa.Array:
    """:func:`likeness` of Arrow arrays."""
    found = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        if a is None or b is None:
            found.append(None)
        elif a == b:
            found.append(1.0)
        else:
            x, y = ({s[k : k + 8] for k in range(0, len(s), 8)} for s in (a, b))
            # The smallest anchors of both together are a fair sample of all their anchors.
            sample = sorted(x | y)[: ANCHORS if max(len(x), len(y)) == ANCHORS else None]
            found.append(sum(h in x and h in y for h in sample) / len(sample))
    return pa.array(found, pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Up to ``ANCHORS`` hashes of 8 hexadecimal digits in ascending order; empty for null and empty texts."""
    return F.arrow_udf(fingerprints_of, "string")(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of anchors that two fingerprints' texts have in common, 0 to 1; null if either is null."""
    return F.arrow_udf(likeness_of, "double")(left, right)

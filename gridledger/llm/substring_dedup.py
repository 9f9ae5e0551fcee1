"""Removal of word sequences that an earlier document already holds.

Every window of ``width`` consecutive words is compared with all others.  A
window is assigned to a bucket by its minimiser, the smallest hash of a short
word group in it.  Neighbouring windows mostly share their minimiser, so they
travel together as one packed string, in which each word is sent once instead of
``width`` times.  Within a bucket the windows are sorted by hash and equal hashes
are confirmed word by word, so the counts are exact.

Before anything is sent, each chunk of documents settles its own repeats and
sends every distinct window from its first document only.  A passage that stands
in a third of all documents therefore reaches its bucket once per chunk.  The
windows of several chunks are compressed together: the more buckets there are, the
less a chunk has for each, and short strings compress badly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.words import Words, chunks, sequence_hashes, split_words, stable_hashes, texts_of

#: Words in the groups whose smallest hash names a window's bucket.
MINIMISER_WORDS = 3
#: Buckets per shuffle partition; a task holds one bucket at a time.
BUCKETS_PER_PARTITION = 4
#: Bytes of windows that a task gathers before it compresses and sends them.
GATHERED_BYTES = 32 << 20

_SENT = "bucket int, packed binary, sizes binary, ids binary, versions binary, starts binary, spans binary"
_FOUND = "id long, version int, spans binary"
_SENT_FIELDS = pa.schema(
    [("bucket", pa.int32()), *((n, pa.binary()) for n in ("packed", "sizes", "ids", "versions", "starts", "spans"))]
)
_FOUND_FIELDS = pa.schema([("id", pa.int64()), ("version", pa.int32()), ("spans", pa.binary())])


def in_earlier(codes: np.ndarray, starts: np.ndarray, hashes: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """For each window (its start, hash and document id): does a smaller id hold the same words?"""
    order = np.argsort(hashes)
    twin = hashes[order][1:] == hashes[order][:-1]
    shared = np.zeros(len(starts), bool)
    shared[order[1:][twin]] = shared[order[:-1][twin]] = True
    at = np.flatnonzero(shared)
    found = np.zeros(len(starts), bool)
    if len(at):
        label = pd.factorize(hashes[at])[0]
        first = np.empty(label.max() + 1, np.int64)
        first[label[::-1]] = starts[at][::-1]
        if any((codes[starts[at] + k] != codes[first[label] + k]).any() for k in range(width)):
            # Different words met under one hash: tell the windows apart by their words.
            rows = codes[starts[at][:, None] + np.arange(width)]
            label = np.unique(rows, axis=0, return_inverse=True)[1].ravel()
        least = np.full(label.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids[at])
        found[at] = ids[at] > least[label]
    return found


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes and hashes of all words; start, text and hash of each window that lies within one text."""
    codes, distinct = words.codes()
    hashes = stable_hashes(distinct)[codes] if len(codes) else np.empty(0, np.uint64)
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = words.bounds[:-1][text] + within
    return codes, hashes, starts, text, sequence_hashes(hashes, width)[starts]


def _spans(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per document version with the word ranges that its windows cover."""
    order = np.lexsort((starts, versions, ids))
    ids, versions, starts = ids[order], versions[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])
    opens = new.copy()
    opens[1:] |= starts[1:] > starts[:-1] + width
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(ids))[: len(first)] - 1
    ranges = np.stack([starts[first], starts[last] + width], axis=1).astype(np.int32)
    rows = np.flatnonzero(new)
    cuts = np.searchsorted(first, np.append(rows, len(ids)))
    spans = [ranges[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(versions[rows]), pa.array(spans, pa.binary())], schema=_FOUND_FIELDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SENT_FIELDS)], schema=_SENT_FIELDS)


def _packed(gathered: dict[int, list[tuple[bytes, ...]]]) -> pa.RecordBatch:
    """One row per bucket with its words, sizes, ids, versions and starts, each compressed as a whole."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return _batch([(bucket, *(pack(b"".join(x)) for x in zip(*parts)), None) for bucket, parts in gathered.items()])


def _sender(width: int, buckets: int):
    """Settle repeats within a chunk, then pack what is left by bucket."""
    group = min(MINIMISER_WORDS, width)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n_bytes = {}, 0
        for n, batch in enumerate(chunks(batches)):
            words = split_words(texts_of(batch.column("text")))
            row_ids, row_versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version"))
            codes, hashes, starts, text, windows = _windows(words, width)
            if not len(starts):
                continue
            known = in_earlier(codes, starts, windows, row_ids[text], width)
            local = starts - words.bounds[:-1][text]
            if known.any():
                spans = _spans(row_ids[text[known]], row_versions[text[known]], local[known], width)
                blobs = spans.column("spans").to_pylist()
                sizes = np.array([len(b) for b in blobs], np.int32)
                ids, versions = (spans.column(c).to_numpy().tobytes() for c in ("id", "version"))
                yield _batch([(n % buckets, None, sizes.tobytes(), ids, versions, None, b"".join(blobs))])
            groups = sequence_hashes(hashes, group)
            least = groups[starts]
            for k in range(1, width - group + 1):
                least = np.minimum(least, groups[starts + k])
            starts, text, least, local = (x[~known] for x in (starts, text, least, local))
            opens = np.ones(len(starts), bool)
            opens[1:] = (starts[1:] != starts[:-1] + 1) | (least[1:] != least[:-1])
            first = np.flatnonzero(opens)
            size = np.diff(np.append(first, len(starts))) + width - 1
            bucket = (least[first] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            first, size, bucket = first[order], size[order], bucket[order]
            begin, end = words.offsets[starts[first]], words.offsets[starts[first] + size]
            data = memoryview(words.data)
            strings = [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            ids, versions = row_ids[text[first]], row_versions[text[first]]
            local, size = local[first].astype(np.int32), size.astype(np.int32)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist() if len(bucket) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                arrays = (x[a:b].tobytes() for x in (size, ids, versions, local))
                gathered.setdefault(int(bucket[a]), []).append((b"".join(strings[a:b]), *arrays))
            n_bytes += int((end - begin).sum())
            if n_bytes >= GATHERED_BYTES:
                yield _packed(gathered)
                gathered, n_bytes = {}, 0
        if gathered:
            yield _packed(gathered)

    return send


def _counter(width: int):
    """Find the repeats among all windows of a bucket."""

    def count(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        found, packed = [], []
        for row in table.to_pylist():
            if row["packed"] is None:
                cuts = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], np.int32))])
                spans = [row["spans"][a:b] for a, b in zip(cuts[:-1], cuts[1:])]
                ids, versions = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["versions"], np.int32)
                found.append(pa.RecordBatch.from_arrays([pa.array(ids), pa.array(versions), pa.array(spans, pa.binary())], schema=_FOUND_FIELDS))
            else:
                packed.append([unpack(row[c]) for c in ("packed", "sizes", "ids", "versions", "starts")])
        if packed:
            data, sizes, ids, versions, first = (b"".join(x) for x in zip(*packed))
            sizes, ids, versions, first = (np.frombuffer(x, t) for x, t in zip((sizes, ids, versions, first), ("i4", "i8", "i4", "i4")))
            words = split_words(pa.array([data], pa.large_binary()))
            words.bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            codes, _, starts, text, windows = _windows(words, width)
            known = in_earlier(codes, starts, windows, ids[text], width)
            if known.any():
                local = first[text] + starts - words.bounds[:-1][text]
                found.append(_spans(ids[text[known]], versions[text[known]], local[known], width))
        return pa.Table.from_batches(found, _FOUND_FIELDS)

    return count


def _cut(text: str, stay: np.ndarray) -> str:
    """``text`` without the words that don't stay; all else, blanks and line ends included, is left as it is."""
    data = text.encode()
    places = np.array([m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)])
    edges = np.diff(np.concatenate([[0], ~stay, [0]]).astype(np.int8))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    keep = np.concatenate([[0], np.stack([places[first, 0], places[last, 1]], 1).ravel(), [len(data)]])
    return b"".join(data[a:b] for a, b in keep.reshape(-1, 2).tolist()).decode()


def _without_spans(texts: pa.Array, spans: pa.Array, layout: bool = False) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        words = (text or "").encode().split()
        counts.append(len(words))
        if found:
            stay = np.ones(len(words), bool)
            for a, b in np.frombuffer(b"".join(found), np.int32).reshape(-1, 2).tolist():
                stay[a:b] = False
            words = [words[i] for i in np.flatnonzero(stay).tolist()]
        removed.append(counts[-1] - len(words))
        if layout:
            kept.append(_cut(text, stay) if found else text)
        else:
            kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, width: int = 13, layout: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    ``kept_text`` has the kept words joined by one blank; with ``layout`` it is the text itself
    with the repeated passages cut out, and all line ends and indents between the rest.

    A word goes if a window of ``width`` words over it also starts in a document with a
    smaller ``doc_id``.  Windows are judged on the input, not on what is left of it.
    Null texts have no words; rows without a ``doc_id`` are returned whole and compared
    with nothing; rows that repeat a ``doc_id`` do not count as earlier than one another.
    Columns of ``docs`` named like a result are replaced; all others are passed through.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The text stays in its row: as a column of its own it would be shuffled twice.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("version"))
    found = (
        rows.where("id is not null and row.text is not null")
        .select("id", "version", "row.text")
        .mapInArrow(_sender(width, buckets), _SENT)
        .groupBy("bucket")
        .applyInArrow(_counter(width), _FOUND)
        .groupBy("id", "version")
        .agg(F.collect_list("spans").alias("spans"))
    )
    def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _without_spans(texts, spans, layout)

    # Spark copies a deterministic function into filters on its results, and then each text is cut once more.
    cut = F.arrow_udf(without_spans, "n_words long, n_removed long, kept_text string").asNondeterministic()
    joined = rows.join(found, ["id", "version"], "left").select("row", cut("row.text", "spans").alias("result"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    return joined.select(*others, "result.*")

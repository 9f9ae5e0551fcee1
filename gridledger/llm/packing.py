"""Training sequences of lexically related documents with no room left over.

Documents are grouped by their strongest terms, so that related texts tend to meet in a
shard, and each shard has a BM25 index.  A sequence starts from a seed document; the index returns its best unused
neighbours, which fill the sequence in order of score.  The last one is cut where the
sequence is full, and its rest seeds the next.  Document frequencies and the mean length
come from the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.scratch import written
from gridledger.llm.encoding import ENCODED_BYTES, encoder
from gridledger.llm.words import chunks, release_memory, texts_of

K1, B = 1.2, 0.75
#: Strongest terms of a seed that are looked up.
QUERY_TERMS = 24
#: Ids indexed at once in one task.
INDEX_TOKENS = 1_000_000
#: Terms in fewer documents than this hold no group together.
GROUP_TERM = 20
#: Groups at most, documents that they are learnt from, and numbers that describe a document.
GROUPS, SAMPLED, WIDTH = 256, 10_000, 64
#: Ids packed in one task, about.
TASK_IDS = 4_000_000
#: Ranges of related documents at most, and documents by which each range's bounds are set.
RANGES, PER_RANGE = 4096, 64

_PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def _encoded(tokenizer: str, end_id: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=ENCODED_BYTES):
            ids, cuts = encoder(tokenizer).encode(texts_of(batch.column("text")), end_id)
            data = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(cuts * 4), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), data.cast(pa.binary())], ["doc_id", "ids"])

    return encode


def _terms(ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids and where each document starts; then document and term of each distinct pair, with its count."""
    data = ids.cast(pa.large_binary())
    cuts = np.frombuffer(data.buffers()[1], np.int64, len(data) + 1, data.offset * 8) // 4
    flat = np.frombuffer(data.buffers()[2], "<u4")[cuts[0] : cuts[-1]]
    cuts = cuts - cuts[0]
    bits = int(flat.max(initial=0)).bit_length()
    narrow = np.uint32 if len(data) << bits < 1 << 32 else np.uint64  # half as wide sorts in half the time
    found, counts = np.unique(np.repeat(np.arange(len(data), dtype=narrow) << narrow(bits), np.diff(cuts)) | flat, return_counts=True)
    found = found.astype(np.int64)
    return flat, cuts, found >> bits << 32 | found & ((1 << bits) - 1), counts


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of the task hold each id; the document count and all ids' count as id -1 and -2."""
    total, documents, tokens = np.zeros(0, np.int64), 0, 0
    for batch in batches:
        for part in (batch.slice(a, 200) for a in range(0, batch.num_rows, 200)):
            flat, _, pairs, _ = _terms(part.column("ids"))
            found = np.bincount(pairs & 0xFFFFFFFF)
            total, found = (np.pad(x, (0, max(len(total), len(found)) - len(x))) for x in (total, found))
            total, documents, tokens = total + found, documents + part.num_rows, tokens + len(flat)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([[-1, -2], held])), pa.array(np.concatenate([[documents, tokens], total[held]]))], ["term", "n"]
    )


def _strengths(cuts: np.ndarray, pairs: np.ndarray, counts: np.ndarray, rarity: np.ndarray, mean: float) -> np.ndarray:
    """The BM25 weight of each term in its document."""
    length = np.diff(cuts)[pairs >> 32]
    return rarity[pairs & 0xFFFFFFFF] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean))


def _sketches(ids: pa.Array, rarity: np.ndarray, mean: float, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector for each document, alike for those that share strong terms, and its strongest term."""
    _, cuts, pairs, counts = _terms(ids)
    owner, strength = pairs >> 32, _strengths(cuts, pairs, counts, rarity, mean)
    order = np.argsort(owner - strength / (strength.max() + 1))  # by document, strongest first
    first = np.searchsorted(owner, np.arange(len(ids)))  # every document has its last id at least
    kept = order[np.arange(len(order)) - first[owner] < QUERY_TERMS]
    vectors = np.add.reduceat(directions[pairs[kept] & 0xFFFFFFFF] * strength[kept, None], np.searchsorted(owner[kept], np.arange(len(ids))))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), pairs[order[first]] & 0xFFFFFFFF


@dataclass
class Places:
    """Which task packs a document: ranges of topics with about as many ids, each split among ``splits`` tasks."""

    bounds: np.ndarray
    splits: int

    @classmethod
    def of(cls, topics: np.ndarray, sizes: np.ndarray, tasks: int) -> Places:
        """Places for ``tasks`` tasks or a few more, by the topics and sizes of some documents."""
        ranges = min(tasks, RANGES)
        order = np.argsort(topics)
        filled = np.cumsum(sizes[order])
        cuts = np.searchsorted(filled, np.arange(1, ranges) * (filled[-1] / ranges)) if len(topics) else np.zeros(ranges - 1, int)
        return cls(topics[order][cuts] if len(topics) else np.zeros(ranges - 1, np.int64), -(-tasks // ranges))

    @property
    def tasks(self) -> int:
        return (len(self.bounds) + 1) * self.splits

    def task(self, topics: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, topics) * self.splits + (topics & 0xFFFFFF) % self.splits


def _sketcher(rarity: np.ndarray, mean: float, centres: np.ndarray | None = None, places: Places | None = None):
    """The documents' vectors; given ``centres``, their topics and sizes; given ``places`` too, the documents with their task.

    A topic is a document's group, its strongest term and a hash, by which a topic of very
    many documents can be cut.
    """

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(1).standard_normal((len(rarity), WIDTH), np.float32)
        for batch in batches:
            for part in (batch.slice(a, 200) for a in range(0, batch.num_rows, 200)):
                vectors, term = _sketches(part.column("ids"), rarity, mean, directions)
                if centres is None:
                    yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors.astype("<f4")], pa.binary())], ["vector"])
                    continue
                sizes = pa.compute.binary_length(part.column("ids")).to_numpy().astype(np.int64) // 4
                names = pa.compute.fill_null(part.column("doc_id"), -1).to_numpy().astype(np.uint64)
                spread = (names * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64)
                topic = (vectors @ centres.T).argmax(1) << 48 | term << 24 | spread
                if places is None:
                    yield pa.RecordBatch.from_arrays([pa.array(topic), pa.array(sizes)], ["topic", "size"])
                else:
                    task = pa.array(places.task(topic).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), task, pa.array(topic), part.column("ids")], ["doc_id", "task", "topic", "ids"])

    return sketch


def _centres(vectors: np.ndarray) -> np.ndarray:
    """Centres of groups of like vectors (spherical k-means), each followed by the most similar one left."""
    n = min(GROUPS, len(vectors) // 16 + 1)
    found = vectors[np.random.default_rng(2).choice(len(vectors), n, replace=False)] if len(vectors) else np.zeros((1, WIDTH), np.float32)
    for _ in range(8 if len(vectors) else 0):
        group = (vectors @ found.T).argmax(1)
        found = np.array([vectors[group == k].sum(0) if (group == k).any() else found[k] for k in range(n)])
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    path, left = [0], list(range(1, len(found)))
    while left:
        path.append(left.pop(int((found[left] @ found[path[-1]]).argmax())))
    return found[path]


class Shard:
    """A BM25 index over some documents that gives each of them away once."""

    def __init__(self, ids: pa.Array, rarity: np.ndarray, mean: float):
        self.flat, self.cuts, pairs, counts = _terms(ids)
        owner, term = pairs >> 32, pairs & 0xFFFFFFFF
        weight = _strengths(self.cuts, pairs, counts, rarity, mean)
        self._own = np.searchsorted(owner, np.arange(len(ids) + 1))
        self._term, self._strength = term, weight
        order = np.argsort(term, kind="stable")
        self._documents, self._weights = owner[order], weight[order]
        self._postings = np.searchsorted(term[order], np.arange(len(rarity) + 1))
        self.unused = np.ones(len(ids), bool)
        self._next = 0

    def seed(self) -> int | None:
        """The first unused document."""
        while self._next < len(self.unused) and not self.unused[self._next]:
            self._next += 1
        return self._next if self._next < len(self.unused) else None

    def neighbours(self, document: int, tokens: int) -> list[int]:
        """Unused documents by score for the strongest terms of ``document``, about enough for ``tokens`` ids."""
        a, b = self._own[document], self._own[document + 1]
        terms = self._term[a:b]
        if b - a > QUERY_TERMS:
            terms = terms[np.argpartition(self._strength[a:b], -QUERY_TERMS)[-QUERY_TERMS:]]
        spans = [(self._postings[t], self._postings[t + 1]) for t in terms.tolist()]
        found = np.concatenate([self._documents[x:y] for x, y in spans])
        score = np.bincount(found, np.concatenate([self._weights[x:y] for x, y in spans]), len(self.unused)) * self.unused
        order = np.flatnonzero(score)
        order = order[np.argsort(-score[order], kind="stable")]
        sizes = np.cumsum(self.cuts[order + 1] - self.cuts[order])
        return order[: int(np.searchsorted(sizes, tokens)) + 1].tolist()


def _packer(rarity: np.ndarray, mean: float, length: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        room, open_pieces = length, []

        def closed() -> Iterator[pa.RecordBatch]:
            """The last sequence, cut at powers of two, which need no padding."""
            nonlocal sequence
            left = length - room
            size, filled, done = 0, 0, []
            for doc, start, total, _, _, ids in open_pieces:
                while len(ids):
                    if filled == size:
                        size, filled, sequence = 1 << (left.bit_length() - 1), 0, sequence + 1
                    take = min(len(ids), size - filled)
                    done.append((doc, start, total, sequence, filled, ids[:take]))
                    ids, start, filled, left = ids[take:], start + take, filled + take, left - take
            if done:
                yield rows(done)

        def rows(pieces) -> pa.RecordBatch:
            *numbers, ids = zip(*pieces)
            data = pa.array([x.tobytes() for x in ids], pa.binary())
            return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), data], ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])

        def packed(table: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal room, open_pieces, sequence
            shard, names = Shard(table.column("ids").combine_chunks(), rarity, mean), table.column("doc_id").to_pylist()
            done: list[tuple] = []
            queue: list[int] = []
            while (seed := shard.seed()) is not None:
                document = next((d for d in queue if shard.unused[d]), seed)
                queue = queue[queue.index(document) + 1 :] if document in queue else []
                shard.unused[document] = False
                ids = shard.flat[shard.cuts[document] : shard.cuts[document + 1]]
                start, total = 0, len(ids)
                fresh = not queue
                while start < total:
                    take = min(room, total - start)
                    open_pieces.append((names[document], start, total, sequence, length - room, ids[start : start + take]))
                    room, start = room - take, start + take
                    if not room:
                        done += open_pieces
                        room, open_pieces, sequence, fresh = length, [], sequence + 1, True
                if fresh:  # this document, or what is left of it, seeds the sequence
                    queue = shard.neighbours(document, room)
            open_pieces = [(*p[:5], p[5].copy()) for p in open_pieces]
            if done:
                yield rows(done)

        held, tokens = [], 0
        for batch in batches:
            for part in (batch.slice(a, 200) for a in range(0, batch.num_rows, 200)):
                held.append(part)
                tokens += pa.compute.sum(pa.compute.binary_length(part.column("ids"))).as_py() // 4
                if tokens >= INDEX_TOKENS:
                    yield from packed(pa.Table.from_batches(held))
                    held, tokens = [], 0
                    release_memory()
        if held:
            yield from packed(pa.Table.from_batches(held))
        yield from closed()
        release_memory()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """All ids of all documents in sequences of ``length``; one row per piece of a document.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's; ``ids`` are
    little-endian, 4 bytes each.  A document's last id is ``end_id``; null texts are empty and
    have that id alone.  A task's last ids go into sequences whose lengths are powers of two.
    Rows without or with repeated ``doc_id`` are packed like all others.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = written(rows.mapInArrow(_encoded(tokenizer, end_id), "doc_id long, ids binary"), "token-ids")
    # At most one row per id of the vocabulary reaches the driver.
    counted = tokens.select("ids").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in counted.collect()}
    documents, total = found.pop(-1, 0), found.pop(-2, 0)
    rarity = np.zeros(max(found, default=0) + 1)
    terms, n = np.fromiter(found, np.int64), np.fromiter(found.values(), np.float64)
    rarity[terms] = np.log1p((documents - n + 0.5) / (n + 0.5))
    mean = total / max(documents, 1)
    grouping = rarity.copy()
    grouping[terms[n < min(GROUP_TERM, documents / 100)]] = 0
    # The driver sees a bounded sample of short vectors.
    sample = tokens.select("ids").sample(min(1.0, SAMPLED / max(documents, 1)), seed=3).mapInArrow(_sketcher(grouping, mean), "vector binary")
    centres = _centres(np.frombuffer(b"".join(r.vector for r in sample.collect()), "<f4").reshape(-1, WIDTH))
    tasks = total // TASK_IDS + 1
    some = tokens.sample(min(1.0, PER_RANGE * min(tasks, RANGES) / max(documents, 1)), seed=4)
    topics = some.mapInArrow(_sketcher(grouping, mean, centres), "topic long, size long").collect()
    places = Places.of(np.array([r.topic for r in topics], np.int64), np.array([r.size for r in topics], np.int64), tasks)
    placed = tokens.mapInArrow(_sketcher(grouping, mean, centres, places), "doc_id long, task int, topic long, ids binary")
    sharded = placed.repartitionById(places.tasks, "task").sortWithinPartitions("topic", "doc_id").select("doc_id", "ids")
    return sharded.mapInArrow(_packer(rarity, mean, length), _PIECES)

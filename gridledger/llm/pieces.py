"""SentencePiece encoding by one pass of an Aho-Corasick automaton.

The automaton holds all pieces of a model.  At each character it reports, along its
output links, every piece that ends there, and the best way to reach that place is
settled at once.  For a unigram model the best way has the highest total score.  A BPE
model's scores only order its merges, so there the way counts whose last two pieces BPE
itself would leave side by side; exactly one does.  Both give the ids that the model
was trained for.  Each worker remembers the ids of words that it has met.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from gridledger.llm.words import chunks, texts_of

BLANK = "▁"
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


class PieceModel:
    """Encoder and decoder for the model file's pieces."""

    def __init__(self, data: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(data)
        self._library = SentencePieceProcessor(model_proto=data)
        self._merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self._prefix = proto.normalizer_spec.add_dummy_prefix
        kinds = proto.SentencePiece
        self._ids, self._scores, self._bytes, self.table = {}, [], [0] * 256, []
        self._automaton = ahocorasick.Automaton()
        for i, piece in enumerate(proto.pieces):
            self._scores.append(piece.score)
            if piece.type == kinds.BYTE:
                self._bytes[int(piece.piece[3:5], 16)] = i
                self.table.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self._ids[piece.piece] = i
                self._automaton.add_word(piece.piece, (len(piece.piece), i))
                self.table.append(piece.piece.replace(BLANK, " ").encode())
            else:
                self.table.append(b"")
        self._automaton.make_automaton()
        self._names = {i: p for p, i in self._ids.items()}
        self._piece_scores = {p: self._scores[i] for p, i in self._ids.items()}
        self._letters = {p for p in self._ids if len(p) == 1}
        self._fallback = proto.trainer_spec.byte_fallback
        self._unknown = proto.trainer_spec.unk_id
        self._unknown_score = min(self._scores) - 10
        self._by_word = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self._ids)
        self._known: dict[str, bytes] = {}
        self._neighbours: dict[tuple[int, int], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges in order of score, leftmost first."""
        parts, scores = list(text), self._piece_scores
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Would BPE leave the two pieces as they are, side by side?"""
        known = self._neighbours.get((left, right))
        if known is None:
            a, b = self._names[left], self._names[right]
            known = self._neighbours[left, right] = self._merged(a + b) == [a, b]
        return known

    def _lasting(self, word: str) -> list[int]:
        """Ids that BPE gives ``word``, all of whose characters are pieces."""
        last: list[int | None] = [-1] + [None] * len(word)  # the piece before each place, once settled
        known = self._neighbours
        for end, (size, piece) in self._automaton.iter(word):
            left = last[end + 1 - size]
            if left is None or last[end + 1] is not None:
                continue
            apart = left < 0 or known.get((left, piece))
            if self._stay_apart(left, piece) if apart is None else apart:
                last[end + 1] = piece
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= len(self._names[last[at]])
        return ids[::-1]

    def _best(self, word: str) -> list[int]:
        """Ids of the best way through ``word``; -1 for a character without a piece."""
        if self._merges and self._letters.issuperset(word):
            return self._lasting(word)
        n = len(word)
        ways: list[tuple[float, int, int] | None] = [(0.0, 0, -1)] + [None] * n  # score, start and id of the last piece
        ends: list[list[tuple[int, int]]] = [[] for _ in range(n + 1)]
        for end, found in self._automaton.iter(word):
            ends[end + 1].append(found)
        for end in range(1, n + 1):
            best = None
            for size, piece in ends[end]:
                before = ways[end - size]
                if before is None:
                    continue
                if not self._merges:
                    score = before[0] + self._scores[piece]
                    if best is None or score > best[0]:
                        best = (score, end - size, piece)
                elif before[2] < 0 or self._stay_apart(before[2], piece):
                    best = (0.0, end - size, piece)
                    break
            if word[end - 1] not in self._ids and ways[end - 1]:
                score = ways[end - 1][0] + self._unknown_score
                if best is None or score > best[0]:
                    best = (score, end - 1, -1)
            ways[end] = best
        ids, at = [], n
        while at:
            _, start, piece = ways[at]
            ids += [piece] if piece >= 0 else [self._bytes[b] for b in reversed(word[start:at].encode())] if self._fallback else [self._unknown]
            at = start
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The text's ids."""
        normal = self._library.Normalize(text)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        if len(self._neighbours) > 4 * REMEMBERED_WORDS:
            self._neighbours = {}
        known, found = self._known, []
        for word in _WORD.findall(normal) if self._by_word else [normal]:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = np.array(self._best(word), "<u4").tobytes()
            found.append(ids)
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that encoding puts first."""
        table = self.table
        data = b"".join([table[i] for i in ids.tolist()])
        return (data[1:] if self._prefix and data[:1] == b" " else data).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The worker's model for the file at ``path``, which every executor can open."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _coder(model: str, decode: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if decode else chunks(batches):
            pieces = piece_model(model)
            if decode:
                done = pa.array([pieces.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column("ids").to_pylist()], pa.string())
            else:
                done = pa.array([pieces.encode(x).tobytes() for x in texts_of(batch.column("text")).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], done], [*batch.schema.names[:-1], "text" if decode else "ids"])

    return run


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, 4 bytes each) of each row; null and empty texts have none."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_coder(model, False), "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encoded`` with ``text`` in place of their last column, ``ids``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields[:-1])
    return encoded.mapInArrow(_coder(model, True), f"{schema}, text string")

"""Ranked lexical search of a whole corpus for a set of queries.

Every document scores the sum of its weighted query terms.  Documents are searched in
blocks, one term at a time, rarest first.  A document gets an accumulator when a term
first finds it; once the terms left cannot lift a new document to the k-th score known so
far, no more accumulators are made and only those that exist are brought to their exact
score.  Each task keeps its k best for each query, and the best of all tasks are merged.

Queries are taken in groups of some megabytes, so the terms that tasks hold are bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.scratch import written
from gridledger.llm.words import Words, chunks, release_memory, split_words, texts_of

#: Bytes of query text searched for at once.
QUERY_BYTES = 4 << 20

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)

_POSTINGS = "doc_id long, n long, terms binary, counts binary"


def terms_of(texts: pa.Array) -> Words:
    """The terms of each text, with A-Z in lower case."""
    data = texts.cast(pa.large_binary())
    cuts = np.frombuffer(data.buffers()[1], np.int64, len(data) + 1, data.offset * 8)
    body = np.frombuffer(data.buffers()[2] or b"", np.uint8)[cuts[0] : cuts[-1]]
    parts = [None, pa.py_buffer(cuts - cuts[0]), pa.py_buffer(_TERM_BYTES[body])]
    return split_words(pa.Array.from_buffers(pa.large_binary(), len(data), parts), lower=True)


@dataclass
class Queries:
    """Query ids, all their distinct terms, and the numbers of each query's terms."""

    ids: list[int]
    vocabulary: pa.Array
    terms: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Queries:
        ids = sorted({i for i, _ in rows})
        words = terms_of(pa.array([t for _, t in rows], pa.large_string()))
        codes, distinct = words.codes()
        found = {i: [] for i in ids}
        for (i, _), a, b in zip(rows, words.bounds[:-1], words.bounds[1:]):
            found[i].append(codes[a:b])
        return cls(ids, distinct, [np.unique(np.concatenate(found[i])) for i in ids])


def _postings(vocabulary: pa.Array):
    """Each document's length in terms, and the query terms that it holds with their counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = terms_of(texts_of(batch.column("text")))
            codes, distinct = words.codes()
            known = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
            term = known[codes] if len(codes) else np.empty(0, np.int32)
            sizes = np.diff(words.bounds)
            pairs = np.repeat(np.arange(len(sizes), dtype=np.int64) << 32, sizes) | np.maximum(term, 0)
            pairs, counts = np.unique(pairs[term >= 0], return_counts=True)
            cuts = pa.py_buffer(np.searchsorted(pairs, np.arange(len(sizes) + 1) << 32).astype(np.int32) * 4)
            held = [pa.Array.from_buffers(pa.binary(), len(sizes), [None, cuts, pa.py_buffer(x.astype("<i4"))]) for x in (pairs & 0xFFFFFFFF, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes.astype(np.int64)), *held], ["doc_id", "n", "terms", "counts"])

    return count


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 4-byte numbers of a binary column, and where each row's start."""
    data = column.cast(pa.large_binary())
    cuts = np.frombuffer(data.buffers()[1], np.int64, len(data) + 1, data.offset * 8) // 4
    return np.frombuffer(data.buffers()[2] or b"", "<i4")[cuts[0] : cuts[-1]], cuts - cuts[0]


def _frequencies(size: int):
    """Documents of the task that hold each term; as term -1 those with any term, as -2 all terms' count."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents, length = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            total += np.bincount(_numbers(batch.column("terms"))[0], minlength=size)
            n = batch.column("n").to_numpy()
            documents, length = documents + np.count_nonzero(n), length + int(n.sum())
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(total[held], [documents, length]))], ["term", "n"])

    return count


@dataclass
class Weights:
    """Corpus statistics: weight of each term, number of documents with terms, and number of all terms."""

    term: np.ndarray
    documents: int
    length: int

    def impacts(self, term: np.ndarray, count: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of ``term`` add to the score of a document with ``n`` terms."""
        norm = 10 + 90 * n * self.documents // max(self.length, 1)
        return self.term[term] * (1_000_000_000 * count // (1000 * count + 8 * norm))


class Block:
    """Some documents by term."""

    def __init__(self, batch: pa.RecordBatch, weights: Weights):
        term, cuts = _numbers(batch.column("terms"))
        count = _numbers(batch.column("counts"))[0].astype(np.int64)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
        impact = weights.impacts(term, count, batch.column("n").to_numpy()[owner])
        order = np.argsort(term, kind="stable")
        self.size = batch.num_rows
        self.documents, self.impact = owner[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights.term) + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights.term), np.int64)
        if len(held):
            self.most[held] = np.maximum.reduceat(self.impact, self.starts[held])

    def scores(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, with exact scores; ``least`` is the k-th score known before.

        ``terms`` come rarest first.
        """
        terms = terms[self.most[terms] > 0]
        left = np.cumsum(self.most[terms][::-1])[::-1]
        score = np.zeros(self.size, np.int64)
        survivors = None
        for term, bound in zip(terms.tolist(), left.tolist()):
            span = slice(self.starts[term], self.starts[term + 1])
            documents, impact = self.documents[span], self.impact[span]
            if survivors is None:
                if bound >= least and k < self.size:
                    least = max(least, int(np.partition(score, -k)[-k]))
                if bound < least:  # a new document cannot reach the k-th any more
                    survivors = score > 0
            if survivors is not None:
                known = survivors[documents]
                documents, impact = documents[known], impact[known]
            score[documents] += impact
        found = np.flatnonzero((score > 0) & (score >= least))
        return found, score[found]


def _searcher(queries: Queries, weights: Weights, k: int):
    terms = [t[np.argsort(-weights.term[t], kind="stable")] for t in queries.terms]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in terms]
        for batch in batches:
            block, names = Block(batch, weights), batch.column("doc_id").to_numpy()
            for q, wanted in enumerate(terms):
                ids, scores = best[q]
                found, score = block.scores(wanted, k, int(scores[-1]) if len(scores) == k else 0)
                if len(found):
                    ids, scores = np.append(ids, names[found]), np.append(scores, score)
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
            release_memory()
        query = np.repeat(np.array(queries.ids, np.int64), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([b[i] for b in best]) if best else np.empty(0, np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return search


def _best(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    postings = written(docs.mapInArrow(_postings(queries.vocabulary), _POSTINGS), "postings")
    size = len(queries.vocabulary)
    # At most one row per query term reaches the driver.
    counted = postings.mapInArrow(_frequencies(size), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in counted.collect()}
    documents, length = found.pop(-1, 0), found.pop(-2, 0)
    weight = np.zeros(size, np.int64)
    for term, df in found.items():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    return postings.mapInArrow(_searcher(queries, Weights(weight, documents, length), k), "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  Equal scores
    rank by ascending ``doc_id``; documents without any of a query's terms are not returned, so a
    query may have fewer rows or none.  Null texts have no terms.  Documents without ``doc_id``
    and queries without ``item_id`` are left out.  Rows that repeat a ``doc_id`` are ranked one
    by one; rows that repeat an ``item_id`` make one query with the terms of all of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // QUERY_BYTES + 1
    found = None
    for group in range(groups):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if rows or (found is None and group == groups - 1):
            part = _best(docs, Queries.of([tuple(r) for r in rows]), k)
            found = found.unionByName(part) if found else part
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

"""Toxic text by bags of subwords.

Every character n-gram has a vector; a word is the mean of its n-grams and a passage the
mean of its words, which a linear softmax turns into a probability.  Vectors and softmax
are trained together.  A misspelt insult shares most n-grams with the known one and so
lands near it.  Insults fill a small part of long texts, so a document is as toxic as its
worst passage of ``PASSAGE_WORDS`` words, in training as in scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.words import CHUNK_BYTES, Words, sequence_hashes, split_words, texts_of

GRAMS = (3, 4, 5)
BUCKETS = 1 << 16
DIMENSIONS = 8
PASSAGE_WORDS = 12
#: Labelled documents of each class used for training at most.
TRAINING_ROWS = 1000
STEPS = 60
RATE = 0.05
#: Passages are means over many n-grams, so evidence for one of them starts out this much larger.
START_SCALE = 8.0


@dataclass
class ToxicityModel:
    """One vector per n-gram bucket, and the softmax weights of the toxic class against the other."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: float

    def bucket_scores(self) -> np.ndarray:
        """What each n-gram adds; scoring needs no more of the vectors, as the model is linear in them."""
        return self.vectors @ self.weights


def subwords(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words (blanks mark their ends), and the word of each."""
    cuts = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1)
    text = np.concatenate([[32], np.frombuffer(distinct.buffers()[2], np.uint8)[: cuts[-1]]]).astype(np.uint64)
    buckets, words = [], []
    for n in GRAMS:
        hashes = sequence_hashes(text, n)
        counts = np.maximum(np.diff(cuts) + 2 - n, 0)
        word = np.repeat(np.arange(len(distinct)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        buckets.append(((hashes[cuts[word] + within] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int32))
        words.append(word.astype(np.int32))
    return np.concatenate(buckets), np.concatenate(words)


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of every passage, and where each text's passages start."""
    sizes = np.diff(words.bounds)
    counts = np.maximum(sizes - PASSAGE_WORDS, 0) + 1
    text = np.repeat(np.arange(len(sizes)), counts)
    cuts = np.cumsum(counts) - counts
    first = words.bounds[:-1][text] + np.arange(counts.sum()) - cuts[text]
    return first, np.minimum(sizes, PASSAGE_WORDS)[text], cuts


class _Bags:
    """Texts as word numbers and words as n-gram buckets."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts, lower=True)
        self.codes, distinct = self.words.codes()
        self.buckets, self.owner = subwords(distinct) if len(distinct) else (np.empty(0, np.int32),) * 2
        self.n_words = len(distinct)
        self.grams = np.maximum(np.bincount(self.owner, minlength=self.n_words), 1)
        self.first, self.length, self.cuts = _passages(self.words)

    def passage_scores(self, bucket_scores: np.ndarray) -> np.ndarray:
        word = np.bincount(self.owner, bucket_scores[self.buckets], self.n_words) / self.grams
        total = np.concatenate([[0], np.cumsum(word[self.codes])])
        return (total[self.first + self.length] - total[self.first]) / np.maximum(self.length, 1)


def _counting(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _evidence(bags: _Bags, labels: np.ndarray) -> np.ndarray:
    """Log odds of each n-gram by how many texts of either class hold it, where training starts."""
    text = np.repeat(np.arange(len(labels)), np.diff(bags.words.bounds))
    pairs = np.unique(text.astype(np.int64) * bags.n_words + bags.codes)
    order = np.argsort(bags.owner, kind="stable")
    buckets, starts = bags.buckets[order], np.searchsorted(bags.owner[order], np.arange(bags.n_words + 1))
    seen = np.zeros((2, BUCKETS))
    for t, codes in enumerate(np.split(pairs % bags.n_words, np.searchsorted(pairs, np.arange(1, len(labels)) * bags.n_words))):
        counts = starts[codes + 1] - starts[codes]
        held = np.unique(buckets[np.repeat(starts[codes], counts) + _counting(counts)])
        seen[int(labels[t]), held] += 1
    totals = np.array([len(labels) - labels.sum(), labels.sum()])[:, None]
    rates = np.log((seen + 1) / (totals + 2))
    return rates[1] - rates[0]


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit vectors and softmax together by gradient steps on each text's passages."""
    rng = np.random.default_rng(11)
    labels = np.asarray(labels, float)
    model = ToxicityModel(rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 1, DIMENSIONS), 0.0)
    if not len(texts) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(model.vectors * 0, model.weights, float(np.log(share / (1 - share))))
    bags = _Bags(pa.array(texts, pa.large_string()))
    weights = rng.normal(0, 1, DIMENSIONS)
    start = _evidence(bags, labels)
    model = ToxicityModel(model.vectors + np.outer(start, weights) * START_SCALE / (weights @ weights), weights, -1.0)
    importance = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(bags.cuts, len(bags.first))))
    mean, spread = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, STEPS + 1):
        score = bags.passage_scores(model.bucket_scores()) + model.bias
        worst = np.maximum.reduceat(score, bags.cuts)
        chosen = np.flatnonzero(score == worst[text])
        chosen = chosen[np.unique(text[chosen], return_index=True)[1]]
        error = (1 / (1 + np.exp(-worst)) - labels) * importance
        at = np.repeat(bags.first[chosen], bags.length[chosen]) + _counting(bags.length[chosen])
        word = np.bincount(bags.codes[at], np.repeat(error / np.maximum(bags.length[chosen], 1), bags.length[chosen]), bags.n_words)
        bucket = np.bincount(bags.buckets, (word / bags.grams)[bags.owner], BUCKETS)
        # One step size for all vectors: n-grams of few texts stay near their start.
        slopes = (bucket[:, None] * model.weights, np.append(bucket @ model.vectors, error.sum()))
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * np.sum(slope**2) / max(1, np.count_nonzero(slope))
        vectors, others = (RATE * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12) for m, v in zip(mean, spread))
        model = ToxicityModel(model.vectors - vectors, model.weights - others[:-1], model.bias - float(others[-1]))
    return model


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the ``text`` of ``docs`` that ``labels`` marks as ``toxic`` 1 or 0, by ``doc_id``.

    At most ``TRAINING_ROWS`` of each class are used, picked by a hash of ``doc_id`` from the
    labels alone, so that no other text is moved.  Rows with other labels and null texts are
    left out.
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic").distinct()
    picks = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS) for label in (0, 1)]
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picks[0].unionByName(picks[1])), "doc_id")
    rows = sorted(chosen.collect(), key=lambda r: (r.toxic, r.doc_id, r.text))
    return train([r.text for r in rows], np.array([r.toxic for r in rows]))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null and empty texts get that of no words at all."""
    table, bias = model.bucket_scores(), model.bias

    def score(texts: pa.Array) -> pa.Array:
        found, texts = [], texts_of(texts)
        sizes = pa.compute.binary_length(texts).to_numpy()
        part = np.cumsum(sizes) // CHUNK_BYTES
        for a, b in zip(*(lambda c: (c[:-1], c[1:]))(np.flatnonzero(np.diff(part, prepend=-1, append=-1)))):
            bags = _Bags(texts.slice(a, b - a))
            found.append(np.maximum.reduceat(bags.passage_scores(table), bags.cuts) + bias)
        return pa.array(1 / (1 + np.exp(-np.concatenate(found)))) if found else pa.array([], pa.float64())

    return F.arrow_udf(score, "double")(text)

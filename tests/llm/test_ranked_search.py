import math
import random
import re

from pyspark.sql import functions as F

from gridledger.llm import ranked_search
from gridledger.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, queries, k=10):
    """Every document's score for every query, in whole numbers."""
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    documents, length = len(held), sum(len(t) for _, t in held)
    out = []
    for item in sorted({q for q, _ in queries}):
        scores = {}
        for term in {t for q, text in queries if q == item for t in terms(text)}:
            df = sum(term in t for _, t in held)
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
            for i, t in held:
                tf = t.count(term)
                norm = 100 - 90 + 90 * len(t) * documents // length
                scores[i] = scores.get(i, 0) + weight * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return out


def made_up(seed, n):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Äpfel", "it's", "x_y", "X", "é"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(n)]
    docs += [(n, docs[0][1]), (n + 1, docs[0][1]), (n + 2, None), (n + 3, ""), (n + 4, "--- \n"), (n + 5, "äpfel ÄPFEL X")]
    queries = [(q, " ".join(rng.choices(words, k=rng.choice([1, 4, 30])))) for q in range(12)]
    return docs, queries + [(50, docs[0][1]), (51, None), (52, "nowhere-to-be-found"), (53, "!"), (54, "x X äpfel")]


def result(spark, docs, queries, parts=3, **options):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(parts)
    q = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(tuple(r) for r in search(d, q, **options).collect())


def test_equals_scoring_everything(spark):
    docs, queries = made_up(1, 300)
    assert result(spark, docs, queries) == by_hand(docs, queries)
    assert result(spark, docs, queries, k=2) == by_hand(docs, queries, 2)


def test_small_blocks_and_groups_of_queries(spark, monkeypatch):
    docs, queries = made_up(2, 400)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        assert result(spark, docs, queries, parts=2) == by_hand(docs, queries)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_accumulators_are_limited():
    """Once nothing new can reach the k-th score, a common term opens no accumulator."""
    import numpy as np
    import pyarrow as pa

    def packed(rows):
        return pa.array([np.array(r, "<i4").tobytes() for r in rows], pa.binary())

    batch = pa.RecordBatch.from_arrays([pa.array([5, 5, 5, 5]), packed([[0, 1], [1], [1], []]), packed([[1, 1], [1], [1], []])], ["n", "terms", "counts"])
    block = ranked_search.Block(batch, ranked_search.Weights(np.array([2000, 10]), 4, 20))
    found, scores = block.scores(np.array([0, 1]), 1, 0)
    assert found.tolist() == [0]
    assert scores.tolist() == [block.impact[0] + block.impact[1]]


def test_odd_rows(spark):
    docs = [(None, "a b"), (1, "a b"), (1, "a"), (2, None)]
    assert [r[:3] for r in result(spark, docs, [(7, "a"), (7, "b"), (None, "a")])] == [(7, 1, 1), (7, 2, 1)]
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("n", "score", "rank")})
    q = spark.createDataFrame([(7, "a")], "item_id long, text string").withColumn("doc_id", F.lit(0))
    assert search(d, q).count() == 2
    assert search(d.limit(0), q).collect() == []
    assert search(d, q.limit(0)).collect() == []

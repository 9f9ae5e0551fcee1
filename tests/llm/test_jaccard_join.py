import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridledger.llm import jaccard_join
from gridledger.llm.jaccard_join import bitmap, bitmaps, most_common, possible, similar_documents, tile_links


def by_hand(rows, percent=80):
    """Every pair of sets, then the smallest id reached."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return sorted((i, len(sets[i]), top(i)) for i in sets)


def made_up(seed, bases, copies, passage=0):
    """Texts with edited copies of copies; all of them may share a passage."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choices("abcdefgh", k=4))

    shared = " ".join(word() for _ in range(passage))
    rows = []
    for _ in range(bases):
        text = [word() for _ in range(rng.choice([1, 3, 5, 8, 40, 60, 200]))]
        for _ in range(rng.randint(1, copies)):
            rows.append(" ".join(text) + " " + shared)
            text = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 50)):
                text[rng.randrange(len(text))] = word()
    rng.shuffle(rows)
    return [(i, t) for i, t in enumerate([*rows, None, "", "  \n", "One two", "one TWO", "É a b c d", "é a b c d"])]


def result(df, **options):
    return sorted(tuple(r) for r in similar_documents(df, **options).collect())


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = made_up(3, 14, 12)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert result(df) == by_hand(rows)
    assert result(df, percent=60) == by_hand(rows, 60)


def test_meetings_across_batches():
    keys = [(1, 5), (2, 1), (2, 4), (2, 9), (2, 9), (3, 7), (4, 2), (4, 3), (5, 8), (5, 9), (6, 1)]
    for size in range(1, 12):
        parts = [keys[a : a + size] for a in range(0, len(keys), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*p)], ["key", "id"]) for p in parts]
        found = {(r["hub"], r["id"]) for b in jaccard_join._meeting(batches) for r in b.to_pylist()}
        assert found == {(1, 1), (1, 4), (1, 9), (2, 2), (2, 3), (8, 8), (8, 9)}


def test_split_tiles_and_a_widespread_passage_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 300)
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 8)
    rows = made_up(5, 25, 10, passage=30)
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == by_hand(rows)


@pytest.mark.parametrize("seed", range(5))
def test_bitmaps_never_bound_too_low(seed):
    rng = np.random.default_rng(seed)
    sets = [np.unique(rng.integers(0, 500, rng.integers(1, 300)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(40)]
    sets = sorted([*sets, *(s[: len(s) * 9 // 10 + 1] for s in sets[:9])], key=len)
    sizes, maps = np.array([len(s) for s in sets]), bitmaps([bitmap(s) for s in sets])
    exact = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    for k in range(len(sets)):
        assert (most_common(maps, sizes, k, np.arange(len(sets))) >= exact[k]).all()
    linked = 100 * exact >= 80 * (sizes[:, None] + sizes - exact)
    assert (possible(sizes, maps, 80) >= (linked.sum(1) > 1)).all()


def test_only_askers_look_for_links():
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(d) for d in (0, 5, 5, 300, 303)]
    links = tile_links(np.array([1, 2, 3, 4, 5]), sets, np.array([True, False, False, False, False]), 1, 80)
    assert sorted(links) == [(1, 2), (1, 3)]


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "q r s t u v"), (3, "q r s t u v"), (4, None)], "doc_id long, text string")
    got = similar_documents(df.withColumns({c: F.lit("x") for c in ("id", "hub", "digest", "keys")})).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (2, 2), (2, 2), (3, 2), (4, 4)]
    assert similar_documents(df.limit(0)).collect() == []

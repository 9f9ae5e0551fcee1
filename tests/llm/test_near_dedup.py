import random

from pyspark.sql import functions as F

from gridledger.llm import near_dedup
from gridledger.llm.components import component_ids
from gridledger.llm.near_dedup import near_duplicates


def by_hand(rows, percent=75):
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
    return sorted((i, len(sets[i]), top(i), top(i) == i) for i in sets)


def made_up(seed=3, bases=12, copies=12):
    """Texts with edited copies of copies, so that groups hang together by chains."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choices("abcdefgh", k=4))

    rows = []
    for _ in range(bases):
        text = [word() for _ in range(rng.choice([3, 8, 60, 200]))]
        for _ in range(rng.randint(1, copies)):
            rows.append(" ".join(text))
            if rng.random() < 0.8:
                text = list(text)
                for _ in range(rng.randint(0, 1 + len(text) // 60)):
                    text[rng.randrange(len(text))] = word()
    rng.shuffle(rows)
    return [(i, t) for i, t in enumerate([*rows, None, "", "  \n", "One two", "one TWO", "É a b c d", "é a b c d"])]


def result(df, **options):
    return sorted(tuple(r) for r in near_duplicates(df, **options).collect())


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = made_up()
    assert result(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == by_hand(rows)


def test_split_hubs_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 400)
    rows = made_up(5, 6, 25)
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == by_hand(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "q r s t u v"), (3, "q r s t u v"), (4, None)], "doc_id long, text string")
    got = near_duplicates(df.withColumns({c: F.lit("x") for c in ("id", "hub", "digest")})).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (2, 2, True), (2, 2, True), (3, 2, False), (4, 4, True)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_components_of_a_chain(spark):
    chain = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 100), (60, 50)], "a long, b long"))
    assert {tuple(r) for r in component_ids(chain).collect()} == {(i, 0) for i in range(41)} | {(60, 50), (50, 50)}

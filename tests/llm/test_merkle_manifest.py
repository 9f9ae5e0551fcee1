import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gridledger.llm.merkle_manifest import prove_rows

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [doc_id, source, lang, n_chars, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The top of a tree, and for each node its siblings level by level and its slot among them."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = nodes[k - k % 3 : k - k % 3 + 3]
            path.append((run[: k % 3], run[k % 3 + 1 :]))
        at = [k // 3 for k in at]
        nodes = [digest(*nodes[a : a + 3]) for a in range(0, len(nodes), 3)]
    return nodes[0], paths


def by_hand(rows, changed):
    """All trees built level by level in memory."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources}
    tops = {s: climb([leaf(*r) for r in trees[s]]) for s in sources}
    root, upper = climb([tops[s][0] for s in sources])
    out = []
    for s, above in zip(sources, upper):
        for row, path in zip(trees[s], tops[s][1]):
            node = leaf(*changed(row))
            for left, right in path + above:
                node = digest(*left, node, *right)
            siblings = [x for left, right in path + above for x in left + right]
            out.append((row[0], leaf(*row), tops[s][0], root, digest(*siblings), node, node == root))
    return sorted(out)


def made_up(n, seed=4):
    rng = random.Random(seed)
    rows = []
    for i in rng.sample(range(10 * n), n):
        text = rng.choice([None, "", "a\nb", "é\n\n", "plain"])
        source = rng.choice([None, "", "big", "big", "big", "big", "É", "Z", f"s{rng.randrange(9)}"])
        rows.append((i, text, rng.choice([None, "en"]), source, rng.choice([None, 0, 12])))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_a_tree_built_in_memory(spark, levels):
    rows = made_up(150)
    received = {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    got = prove_rows(spark.createDataFrame(rows, COLUMNS).repartition(4), received, levels=levels).collect()
    changed = by_hand(rows, lambda r: (r[0], r[1] and r[1].replace("\n", ""), *r[2:]) if r[0] % 2 == 0 else r)
    assert sorted(tuple(r) for r in got) == changed
    assert {r.verified for r in got} == {True, False}


def test_one_row_is_its_own_root(spark):
    row = (1, "x", None, None, 1)
    got = prove_rows(spark.createDataFrame([row], COLUMNS)).first()
    assert tuple(got) == (1, leaf(*row), leaf(*row), leaf(*row), digest(), leaf(*row), True)


def test_odd_rows(spark):
    rows = [(None, "a", None, "s", 1), (1, "b", None, "s", 1), (1, "a", None, "s", 1), (1, "a", None, "s", 1)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({c: F.lit("x") for c in ("tree", "at", "digest", "size")})
    got = prove_rows(docs).collect()
    assert len(got) == 4 and all(r.verified for r in got)
    assert {r.root for r in prove_rows(docs.orderBy("text").repartition(3)).collect()} == {got[0].root}
    assert prove_rows(docs.limit(0)).collect() == []

import pytest
from pyspark.sql import functions as F

from gridledger.llm import substring_dedup
from gridledger.llm.substring_dedup import remove_repeats

WIDTH = 4


def by_hand(rows, width):
    """Every window against every other."""
    words = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            key = tuple(w[k : k + width])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < i for j in range(k, k + width)}
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def result(df, width=WIDTH):
    return sorted(tuple(r) for r in remove_repeats(df, width).select("doc_id", "n_words", "n_removed", "kept_text").collect())


ROWS = [
    (5, "a b c d e f g"),
    (1, "x a b  c\td e y"),
    (2, "b c d e"),
    (3, None),
    (4, ""),
    (6, "a b c"),
    (7, "w w w w w w w w"),
    (8, "w w w w w"),
    (9, "é b c\nd e f g \r h"),
    (10, " ".join(f"n{k % 50}" for k in range(5000))),
    (11, " ".join(f"n{k % 50}" for k in range(7, 400))),
]


def test_equals_comparison_of_all_windows(spark):
    assert result(spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)) == by_hand(ROWS, WIDTH)


def test_different_words_under_one_hash_are_told_apart(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    words = substring_dedup.split_words(pa.array(["a b c d", "e f g h", "a b c d"]))
    codes, _, starts, text, hashes = substring_dedup._windows(words, WIDTH)
    same = np.zeros_like(hashes)
    assert substring_dedup.in_earlier(codes, starts, same, np.array([1, 2, 3]), WIDTH).tolist() == [False, False, True]


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b c d e"), (1, "a b c d e"), (1, "a b c d e"), (1, "q a b c d"), (2, "a b c d")]
    got = result(spark.createDataFrame(rows, "doc_id long, text string").where("doc_id is not null"))
    assert [r[:3] for r in got] == [(1, 5, 0), (1, 5, 0), (1, 5, 0), (2, 4, 4)]
    whole = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), WIDTH).where("doc_id is null").collect()
    assert [(r.n_words, r.n_removed) for r in whole] == [(5, 0)]


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame(ROWS[:3], "doc_id long, text string")
    odd = df.withColumns({c: F.lit("mine") for c in ("row", "id", "version", "spans", "result", "n_words")})
    got = remove_repeats(odd, WIDTH)
    assert sorted(got.columns) == sorted([*odd.columns, "n_removed", "kept_text"])
    assert {r.spans for r in got.collect()} == {"mine"}
    assert result(df) == sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect())
    assert remove_repeats(df.limit(0), WIDTH).collect() == []


@pytest.mark.parametrize("width", [1, 2, 6])
def test_other_widths(spark, width):
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert result(df, width) == by_hand(ROWS, width)


def test_layout_outside_a_cut_passage_stays(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    rows = [(1, f"{passage}"), (2, f"Title\n\n  first\tline {passage}\n\nEnd é."), (3, "no\n\nrepeat "), (4, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), layout=True).orderBy("doc_id").collect()
    assert [r.kept_text for r in got] == [passage, "Title\n\n  first\tline \n\nEnd é.", "no\n\nrepeat ", None]
    assert [r.n_removed for r in got] == [0, 15, 0, 0]


def test_filters_on_the_counts_do_not_cut_texts_again(spark):
    found = remove_repeats(spark.createDataFrame(ROWS, "doc_id long, text string"), WIDTH)
    some = found.where("n_removed = 0 or n_removed < n_words").select("doc_id", "n_words", "n_removed", "kept_text")
    assert some._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(tuple(r) for r in some.collect()) == [r for r in by_hand(ROWS, WIDTH) if r[2] == 0 or r[2] < r[1]]


def test_texts_are_shuffled_once(spark):
    found = remove_repeats(spark.createDataFrame(ROWS, "doc_id long, text string"), WIDTH)
    node = found.select("doc_id", "n_removed", "kept_text")._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    sent = node.left().output()
    assert "".join(sent.apply(i).dataType().simpleString() for i in range(sent.size())).count("string") == 1


@pytest.mark.parametrize(("limit", "n_sent"), [(1, 7), (1 << 20, 1)])
def test_windows_of_several_chunks_are_packed_together(monkeypatch, limit, n_sent):
    import pyarrow as pa

    monkeypatch.setattr(substring_dedup, "GATHERED_BYTES", limit)
    texts = [" ".join(f"t{i}w{k}" for k in range(20)) for i in range(6)]
    columns = {"id": pa.int64(), "version": pa.int32(), "text": pa.string()}
    batches = [pa.RecordBatch.from_pylist([{"id": i, "version": 0, "text": t}], pa.schema(columns)) for i, t in enumerate([*texts, texts[2]])]
    sent = list(substring_dedup._sender(WIDTH, 1)(batches))
    assert len(sent) == n_sent
    found = substring_dedup._counter(WIDTH)(pa.Table.from_batches(sent))
    assert found.column("id").to_pylist() == [6]

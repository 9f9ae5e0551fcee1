"""The stages one by one and together, on a few made-up documents."""

import os
import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, sentences=12):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)).capitalize() + " " + " ".join("".join(rng.choices("aeiounrst", k=6)) for _ in range(9)) + "." for _ in range(sentences)]


def _documents(spark):
    # The token is made up for the test.
    a, b, shared = _prose(1), _prose(2), " ".join(_prose(3, 6))
    texts = ["\n".join(a), "\n".join(a), "\n".join([*b, shared]), "\n".join([*_prose(4), shared]), "too short", None,
             "\n".join([*_prose(5), "The key is api_token=9xQm2LfT7vRb4KzW8nYc for now."])]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_each_stage_keeps_what_it_should(spark):
    docs = _documents(spark)
    kept = []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == list(pipeline.COLUMNS)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[0, 1, 2, 3, 6], [0, 2, 3, 6], [0, 2, 3, 6], [0, 2, 3, 6]]
    assert kept[2][3] == "\n".join(_prose(4)) + "\n" and kept[2][2] == kept[0][2]
    assert "9xQm2LfT7vRb4KzW8nYc" not in kept[3][6] and "[secret]" in kept[3][6]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_all_stages_pack_the_rest(spark, tmp_path):
    _documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()} == {0, 2, 3, 6}
    _documents(spark).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert pipeline.run(spark, str(tmp_path / "none")).collect() == []

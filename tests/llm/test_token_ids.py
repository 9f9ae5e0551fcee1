"""Ids are those of the tokenizer itself, wherever they are stored or packed."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridledger.llm.elias_fano import EliasFano, encode
from gridledger.llm.encoding import TextEncoder
from gridledger.llm import encoding, packing
from gridledger.llm.packing import pack_documents
from gridledger.llm.pieces import PieceModel
from gridledger.llm.token_store import read_tokens, write_tokens

TEXTS = [
    "The cat, the CAT... isn't here!", "", None, "Straße “quoted”. 12,5% №7 ½ ², é İ", "<|endoftext|> a<|endoftext|>.", "日本語。テスト!\tx\n\ny",
    " lead  and trail ", "🎉🎉?!", "can't. don't! we'll; they'd: 'tis .'s", "word " * 3000, " em space",
]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(word_file):
    found = Tokenizer.from_file(word_file).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return {i: [*e.ids, 2] for i, e in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_word_by_word_equals_whole_texts(word_file, expected):
    ids, cuts = TextEncoder(word_file).encode(pa.array([t or "" for t in TEXTS], pa.large_string()), end_id=2)
    assert {i: ids[a:b].tolist() for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))} == expected


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 900, 901, 10**12], sorted(np.random.default_rng(1).integers(0, 10**7, 5000))])
def test_elias_fano_gives_every_value_back(values):
    found = EliasFano(encode(np.array(values, np.int64)))
    assert found.all().tolist() == list(values)
    assert [found.select(i) for i in range(0, len(values), 97)] == list(values)[::97]


def test_store_round_trip(spark, docs, word_file, expected, tmp_path):
    write_tokens(docs, str(tmp_path / "tokens"), word_file, end_id=2)
    start = 0
    for row in read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert (row.start, row.n_tokens) == (start, len(expected[row.doc_id]))
        start += row.n_tokens
    assert start == sum(map(len, expected.values()))


def test_packing_holds_every_id_once(docs, word_file, expected):
    pieces = pack_documents(docs, word_file, end_id=2, length=256).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.doc_tokens == len(expected[p.doc_id])
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert ids == expected
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + len(p.ids) // 4
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())


def test_related_documents_are_packed_by_the_same_task(spark, word_file, monkeypatch):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghiklmnoprstu"), 6)) for _ in range(460)]
    common, own = words[:300], np.array(words[300:]).reshape(8, 20)
    texts = [(i, " ".join([*rng.choice(common, 100), *rng.choice(own[i % 8], 15)])) for i in range(400)]
    monkeypatch.setattr(packing, "TASK_IDS", 15_000)
    pieces = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), word_file, end_id=2, length=256).collect()
    task = np.zeros(400, int)
    for p in pieces:
        task[p.doc_id] = p.sequence_id >> 32
    assert len(set(task)) > 4
    together = [np.mean(task[k::8][:, None] == task[k::8]) for k in range(8)]
    assert np.mean(together) > 0.5


def test_pieces_equal_the_library_and_decode_exactly():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    model, library = PieceModel(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    for text in (t or "" for t in TEXTS):
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == text


def test_places_cut_a_topic_of_very_many_documents():
    """Made-up topics: most documents have the same group and term, and differ by their hash alone."""
    rng = np.random.default_rng(2)
    topics = np.where(rng.random(20_000) < 0.7, 5 << 48 | 9 << 24, rng.integers(0, 200, 20_000) << 48) | rng.integers(0, 1 << 24, 20_000)
    places = packing.Places.of(topics[:2000], np.full(2000, 10), 20)
    loads = np.bincount(places.task(topics), minlength=places.tasks)
    assert places.tasks == 20 and loads.min() > 500 and loads.max() < 2000


def test_words_are_encoded_once_whatever_their_case_and_accents_stay_right():
    # Made-up words; J and T form one character with these accents in lower case only.
    text = "Meter METER meter J̌ ǰ T̈x ÀB İA"
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    found = TextEncoder(path)
    ids, _ = found.encode(pa.array([text], pa.large_string()))
    assert ids.tolist() == found._tokenizer.encode(text, add_special_tokens=False).ids
    assert [w for w in found._known if w.lower() == b"meter"] == [b"meter"]
    text = "<|ENDOFTEXT|> <|endoftext|>"
    assert found.encode(pa.array([text], pa.large_string()))[0].tolist() == found._tokenizer.encode(text, add_special_tokens=False).ids


def test_words_met_again_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 2)
    found, asked = TextEncoder(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"), []
    encode = found._ids_of
    monkeypatch.setattr(found, "_ids_of", lambda parts: asked.extend(parts) or encode(parts))
    for text in ("one two three", "one four", "one five six"):  # made up
        found.encode(pa.array([text], pa.large_string()))
    assert asked.count("one") == 1

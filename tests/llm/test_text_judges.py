"""Quality rules, secrets, licences, toxicity and fingerprints on made-up texts."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridledger.llm import fingerprints, toxicity
from gridledger.llm.license_scan import find_licenses
from gridledger.llm.quality_rules import judge
from gridledger.llm.secret_scan import find_secrets, known_findings, redact, train

PROSE = "\n".join(" ".join(f"word{8 * i + k}" for k in range(8)) + "." for i in range(9))
# Made-up credentials and harmless look-alikes.
SECRET = "77c1de02fa9b4c3e8d5a6b70f1e2d3c4b5a69788"
TEXTS = [
    PROSE, None, "", " \n ", PROSE + f'\nThe token = "{SECRET}" was left here.', "home | news | sport | mail\n" * 30, "again and again " * 60,
    PROSE.upper(), PROSE + "\nPaid with card 4539578763621486 today.", "Released under the\nMIT License.", "x\n* Licensed under the Apache License, Version 2.0\ny",
]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    phrases = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    seen = collections.Counter(phrases)
    again = {j for k, p in enumerate(phrases) if seen[p] > 1 for j in range(k, k + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({c: F.lit("mine") for c in ("row", "words", "text_hash")})


def clean_texts(spark, texts):
    rows = judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    return [r.quality.clean_text if r.quality.kept else None for r in rows]


def test_paragraphs_stay_apart(spark):
    a, b, c = PROSE.split("\n")[:3], PROSE.split("\n")[3:6], PROSE.split("\n")[6:]
    text = "\n".join(["", " ", *a, "", "\t", *b, "", "home | news | mail", a[0], "", *c, "", ""])
    many = "\n" * 50_000
    assert clean_texts(spark, ["\n".join([*a, many, *b, many, *c])]) == ["\n".join([*a, "", *b, "", *c])]
    assert clean_texts(spark, [text, PROSE, "\n12\n" + PROSE]) == ["\n".join([*a, "", *b, "", *c]), PROSE, PROSE]


def test_sentences_of_other_scripts_pass(spark):
    # Made-up word rows with the sentence marks of Hindi, Urdu, Arabic, Amharic and Burmese; Thai has none.
    words = {"।": "घर", "۔": "گھر", "؟": "بيت", "።": "ቤት", "။": "အိမ်", "": "บ้าน"}
    texts = ["\n".join(" ".join(f"{word}{8 * i + k}" for k in range(8)) + mark for i in range(9)) for mark, word in words.items()]
    assert clean_texts(spark, texts) == texts


def test_quality_counts_and_verdicts(spark):
    rows = {r.doc_id: r for r in judge(docs(spark)).collect()}
    assert {i: tuple(rows[i].quality[:5]) for i in rows} == {i: counts(t) for i, t in enumerate(TEXTS)}
    assert {i for i in rows if rows[i].quality.kept} == {0, 4, 8}
    assert rows[0].quality.clean_text == PROSE and rows[0].words == "mine"


def test_prose_may_mention_boilerplate(spark):
    prose = PROSE.replace("\n", " ") + " The company changed its privacy policy and its terms of use in May."
    texts = [prose, PROSE + "\nRead our privacy policy.", PROSE + "\nAll rights reserved."]
    rows = judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.quality.kept, r.quality.clean_text) for r in rows] == [(True, prose), (True, PROSE), (True, PROSE)]


def test_secrets_are_found_and_masked(spark):
    model = train(known_findings(spark))
    assert [(r.doc_id, r.secret) for r in find_secrets(docs(spark), model).collect()] == [(4, SECRET)]
    masked = {r.doc_id: r.text for r in redact(docs(spark), model).collect()}
    assert masked == {i: t and t.replace(SECRET, "[secret]") for i, t in enumerate(TEXTS)}


def test_every_run_of_a_word_is_judged(spark):
    # Made-up credentials, each behind another key-like run of the same word.
    token, password, signature = "9xQm2LfT7vRb4KzW8nYc", "Jt5wQ0zNc84VhY2bKd7f", "SflKxwRJSMeKKF2QT4fwpMeJf36POk6yJV_adQssw5c"
    cases = {
        f"export AWS_SECRET_KEY_2={token}": "export AWS_SECRET_KEY_2=[secret]",
        f"see https://api.shop.io/v1/users/list?token={token} for": "see https://api.shop.io/v1/users/list?token=[secret] for",
        f'{{"order_id":"20240611-000123-4","password":"{password}"}}': '{"order_id":"20240611-000123-4","password":"[secret]"}',
        f"jwt=eyJhbGciOiJIUzI1NiIsInR5cCI6IkpXVCJ9.eyJzdWIiOiIxMjM0NTY3ODkwIn0.{signature}": "jwt=[secret].[secret].[secret]",
    }
    masked = redact(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string"), train(known_findings(spark)))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == list(cases.values())


def test_licences_within_and_across_lines(spark):
    found = {(r.doc_id, r.first_line, r.last_line, r.license) for r in find_licenses(docs(spark)).collect()}
    assert found == {(9, 0, 1, "MIT"), (10, 1, 1, "Apache-2.0")}


def test_licences_beside_other_text(spark):
    texts = [
        "© 2023 Jane Doe. Licensed under CC BY 4.0.", "Copyright 2021 The Foo Authors. Licensed under the Apache License, Version 2.0.",
        PROSE.replace("\n", " ") + " Released under the MIT License. " + PROSE.replace("\n", " "),
    ]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_line, r.last_line, r.license) for r in found} == {(0, 0, 0, "CC-BY-4.0"), (1, 0, 0, "Apache-2.0"), (2, 0, 0, "MIT")}


def test_toxic_words_are_learnt_with_their_misspellings():
    rng = random.Random(5)

    def text(insults):
        words = ["".join(rng.choices("aeioulnrst", k=5)) for _ in range(60)]
        for insult in insults:
            words[rng.randrange(60)] = insult
        return " ".join(words)

    labels = np.arange(300) % 3 == 0
    model = toxicity.train([text(rng.choices(["blockhead", "dimwitted"], k=3) if y else []) for y in labels], labels.astype(int))
    new = [text(["blockheadd", "dimwited", "blokhead"]) for _ in range(40)] + [text([]) for _ in range(40)]
    bags = toxicity._Bags(pa.array(new, pa.large_string()))
    worst = np.maximum.reduceat(bags.passage_scores(model.bucket_scores()), bags.cuts)
    assert worst[:40].mean() > worst[40:].max()


def test_toxicity_learns_from_labelled_rows_only(spark):
    # Made-up documents: only the labelled ones may teach what an insult is.
    rows = [(i, f"text number {i} and some {'blockheads' if i % 4 == 0 else 'neighbours'} in it") for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None), (None, "x")], "doc_id long, text string").withColumn("toxic", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(90, 1), (None, 1), (61, None), (500, 1)], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity("text", model).alias("score")).where("doc_id >= 60").collect()}
    assert min(scores[i] for i in (60, 64, 68, 72, 76)) > max(scores[i] for i in (61, 62, 63, 65, 66, 67))
    assert 0 <= scores[90] <= 1
    none = toxicity.train_on(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity("text", none).alias("s")).where("s between 0 and 1").count() == 82


def test_fingerprints_follow_shared_text(spark):
    long = " ".join(f"w{k * k % 977}" for k in range(900))
    rows = [(long, long), (long, "other words here. " + long), (long, PROSE), ("", ""), (None, "short"), ("short", "short")]
    df = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    near = [r[0] for r in df.select(fingerprints.likeness("a", "b")).collect()]
    assert near[0] == near[3] == near[5] == 1 and near[1] > 0.8 and near[2] < 0.1 and near[4] == 0


def test_empty_tables(spark):
    none = docs(spark).limit(0)
    assert judge(none).collect() == find_licenses(none).collect() == []

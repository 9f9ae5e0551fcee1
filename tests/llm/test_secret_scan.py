"""The secret scan on made-up credentials and look-alikes in forms that it did not learn from."""

import random
import string

from gridledger.llm.secret_scan import find_secrets, known_findings, train

HEX, MIXED = "0123456789abcdef", string.ascii_letters + string.digits
# None of these is or was in use; each form is filled with random characters.
SECRETS = [
    ("smtp_pass: '{}' # mail", MIXED, 18), ('{{"user": "bob", "private_key": "{}"}}', HEX, 64), ("curl -H 'X-Api-Key: {}' host", MIXED, 32),
    ("os.environ['STRIPE_SECRET'] = '{}'", MIXED, 28), ("login with bob and password {} please", MIXED, 16), ("set AWS id AKIA{} here", string.ascii_uppercase, 15),
    ("mysql://root@db/?pwd={}", MIXED, 20), ("GITHUB_TOKEN=ghp_{}", MIXED, 36), ("jwt_secret={}", HEX, 32), ("<apiKey>{}</apiKey>", MIXED, 40),
]
HARMLESS = [
    ("merged as {} yesterday, see commit log", HEX, 40), ("https://shop.example.com/products/blue-garden-chair-{}", "0123456789", 5),
    ('<link href="/static/css/main.{}.css" rel="stylesheet">', HEX, 8), ("ISBN 978{} in print", "0123456789", 10), ("uuid: {}-1b2c-4d5e-8f90-a1b2c3d4e5f6", HEX, 8),
    ("Call us at 0800-{}-22 today", "0123456789", 6), ("docker pull app@sha256:{}", HEX, 64), ("/home/user/projects/report_2024_{}/index.html", "0123456789", 2),
    ("flight_number_table_{}_column", "0123456789", 2), ("https://video.example.com/embed/{}?start=10", MIXED, 11),
]


def test_precision_and_recall_on_other_forms(spark):
    rng = random.Random(11)
    texts = [(form.format("7" + "".join(rng.choice(chars) for _ in range(n))), bad) for bad, forms in ((1, SECRETS), (0, HARMLESS)) for form, chars, n in forms for _ in range(10)]
    docs = spark.createDataFrame([(i, f"We wrote this down:\n{text}\nand went home.") for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs, train(known_findings(spark))).select("doc_id").distinct().collect()}
    right = sum(texts[i][1] for i in found)
    assert right / 100 >= 0.9 and right / len(found) >= 0.9, (right, len(found))

"""The licence scan against its own templates in made-up surroundings, and against all stretches of short texts."""

import random
import re
import textwrap

from gridledger.llm.license_scan import bigrams, find_licenses
from gridledger.llm.license_texts import TEMPLATES

FILLER = "Quarterly rainfall stayed low while farmers waited for cooler weather"


def scan(spark, texts):
    found = {}
    for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append(r)
    return found


def test_every_template_is_found_in_a_comment_and_inside_a_line(spark):
    comments = ["# Copyright Jane Doe\n" + textwrap.indent(textwrap.fill(text, 72, break_on_hyphens=False), "# ") + "\nimport os" for _, text in TEMPLATES]
    found = scan(spark, comments + [f"{FILLER}. {text} {FILLER}." for _, text in TEMPLATES])
    wrong = [(i, text, found.get(i)) for i, (name, text) in enumerate(TEMPLATES * 2) if [r.license for r in found.get(i, [])] != [name]]
    assert wrong == []


def test_common_notices(spark):
    texts = {
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": "GPL-2.0",
        "Copyright 2020 A. Author. Released under the GNU GPL v3": "GPL-3.0",
        "(c) Some Company. Distributed under the MIT license, see LICENSE": "MIT",
        "The licence plate was found under the apache helicopter in the version of the story": None,
        "SPDX-License-Identifier: LicenseRef-Own": None,
    }
    found = scan(spark, list(texts))
    assert [found[i][0].license if i in found else None for i in range(len(texts))] == list(texts.values())


def test_no_stretch_is_more_alike_than_brute_force_finds(spark):
    rng = random.Random(5)
    short = [(name, text) for name, text in TEMPLATES if len(text.split()) < 12]
    sets = [(name, bigrams([re.sub(r"^\W+|\W+$", "", w.lower()) for w in text.split()])) for name, text in TEMPLATES]
    texts = []
    for _ in range(60):
        words = rng.choice(short)[1].split()
        for _ in range(rng.randrange(4)):  # damage the notice
            words[rng.randrange(len(words))] = rng.choice(["the", "any", "License", "rain"])
        texts.append(" ".join(FILLER.split()[: rng.randrange(6)] + words + FILLER.split()[: rng.randrange(6)]))
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        words = [w for w in (re.sub(r"^\W+|\W+$", "", w.lower()) for w in text.split()) if w]
        stretches = [bigrams(words[a:b]) for a in range(len(words)) for b in range(a + 2, len(words) + 1)]
        best = max(2 * len(s & t) / (len(s) + len(t)) for s in stretches for _, t in sets)
        assert (i in found) == (best >= 0.8), (text, best)
        assert i not in found or max(r.dice for r in found[i]) <= best + 1e-9

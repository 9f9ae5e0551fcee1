"""Labelled findings to learn from: made-up credentials and look-alikes, built from forms and random characters.

None of them is or was in use.
"""

from __future__ import annotations

import random
import string

HEX, LOWER, UPPER = "0123456789abcdef", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits
MIXED, BASE64 = string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"

#: Random parts as (characters, lengths).
KEYS = [(HEX, (32, 40, 64)), (MIXED, (20, 24, 32, 40, 48)), (LOWER, (16, 24, 32)), (BASE64, (40, 44, 64)), (MIXED, (12, 14, 16))]
#: Forms in which services issue keys: lead, characters, length.
ISSUED = [
    ("AKIA", UPPER, 16), ("ASIA", UPPER, 16), ("AIza", MIXED + "-_", 35), ("ghp_", MIXED, 36), ("gho_", MIXED, 36), ("github_pat_", MIXED, 60),
    ("glpat-", MIXED, 20), ("sk_live_", MIXED, 24), ("xoxb-", string.digits, 24), ("eyJ", MIXED, 60),
]
#: Texts around a key as (before, word, after); ``%`` is the key.
ASSIGNED = [
    ("token =", '"%"', ""), ("api_key:", "%", "then"), ("the", "password=%", "of"), ("", 'secret_key="%"', ""), ("export", "APP_SECRET=%", ""),
    ("Authorization: Bearer", "%", ""), ('"client_secret":', '"%",', '"name":'), ("--password", "%", "--host"), ("access_token:", "'%'", ""),
    ("call", "https://api.example.com/v1/items?access_token=%", "for"), ("const apiKey =", "'%';", ""), ("DB_PASSWORD =", "%", "DB_HOST"),
    ("my credentials are", "%", "and"), ("", "auth_token:%", ""), ("passwd:", "%", "user:"), ("the secret is", "%", "so"),
]
ALONE = [("use", "%", "to"), ("of", "%", "the"), ("", "%", ""), ("with", '"%"', "in"), ("", "key=%", "")]
#: Harmless words by the texts around them, as (before, word, after, characters, length).
HARMLESS = [
    ("fixed in commit", "%", "by", HEX, 40), ("revision", "%", "of", HEX, 40), ("the checksum", "md5:%", "of", HEX, 32), ("", "sha256:%", "", HEX, 64),
    ("sha1 =", "%", "file", HEX, 40), ("<script", 'integrity="sha384-%"', "crossorigin", BASE64, 64), ("paid with card", "%", "on", string.digits, 16),
    ("of", "%", "the", string.digits, 16), ("call", "+%", "now", string.digits, 12), ("isbn", "%", "by", string.digits, 13), ("etag:", '"%"', "", HEX, 32),
    ("watch", "https://video.example.com/watch?v=%&list=all-2", "", MIXED, 12), ("see", "https://host.example/static/images/report-%-large", "for", string.digits, 6),
    ("the file", "/data/upload/2023/module_config_test_%.txt", "is", string.digits, 3), ("order", "2024%-000123-4", "was", string.digits, 4),
    ("<img", "src=/assets/img/%.png", "alt", HEX, 32), ("digest:", "%", "size:", HEX, 64), ("at", "https://news.example.org/2024/06/11/the-article-about-%-things", "", string.digits, 2),
    ("the call", "getUserNameFromTable%Column", "returns", string.digits, 1), ("class", '"product-item-large-%"', "id", string.digits, 2), ("export", "APP_SECRET_KEY_%=", "", string.digits, 1),
    ("connect to", "user:pass@db-host-%.example.com", "on", string.digits, 4), ("password_reset_page_version_", "release-candidate-%", "", string.digits, 2),
    ("your token expires on", "2024-%-11T10:20:30Z", "so", "01", 2), ("token counts for", "article-number-%-of-series", "", string.digits, 3),
]


def _random(rng: random.Random, characters: str, length: int) -> str:
    return "".join(rng.choice(characters) for _ in range(length))


def findings(seed: int = 7, repeats: int = 12) -> list[tuple[str, str | None]]:
    """Several hundred texts, each with the key that it gives away, if any; equal arguments give equal ones."""
    rng = random.Random(seed)
    found = []

    def add(form: tuple[str, str, str], random_part: str, secret: bool) -> None:
        found.append((" ".join(form).strip().replace("%", random_part), random_part if secret else None))

    for _ in range(repeats):
        for form in ASSIGNED:
            characters, lengths = rng.choice(KEYS)
            add(form, _random(rng, characters, rng.choice(lengths)), True)
        for lead, characters, length in ISSUED:
            add(rng.choice(ALONE + ASSIGNED), lead + _random(rng, characters, length), True)
        add(rng.choice(ALONE), _random(rng, BASE64, 40), True)  # a long key of all kinds of characters gives itself away
        for *form, characters, length in HARMLESS:
            add(form, _random(rng, characters, length), False)
        uuid = "-".join(_random(rng, HEX, n) for n in (8, 4, 4, 4, 12))
        add(rng.choice(ALONE + [("id", "%", "in"), ("request_id =", '"%"', "")]), uuid, False)
    return found

"""Credentials in these texts are made up for the tests."""

import hashlib
import random
import re
import string

import pytest

from cellcensus.llm import secrets

NONE = re.compile(r"(?!)")


def spans(text, allowed=NONE):
    return [(secrets.KINDS[k], text[s:e]) for s, e, k in secrets.find_secrets(text, allowed)]


@pytest.mark.parametrize("text, expected", [
    (None, []),
    ("", []),
    ("plain words only", []),
    ("Password: hunter2hunter", [("assign", "Password: hunter2hunter")]),
    ("api_key='abc'", []),
    ("x APIKEY = \"abcdefgh\" y", [("assign", 'APIKEY = "abcdefgh')]),
    ("AKIAABCDEFGHIJKL", [("access", "AKIAABCDEFGHIJKL")]),
    ("AKIAABCDEFGHIJK", []),
    ("é " + "0a" * 16, [("hex", "0a" * 16)]),
    ("paſſword=abcdefgh", []),
])
def test_known_shapes(text, expected):
    assert spans(text) == expected


def test_short_value_consumes_its_text():
    assert spans("token=abc token=secret=abcdefgh") == [("assign", "token=secret=abcdefgh")]


def test_random_strings_are_added_and_harmless_ones_are_not():
    key = "q9Zr3Lk8Vx2Wm7Tb5Yc1Hd6"
    assert spans(f"use {key} now") == [("entropy", key)]
    assert spans(f"use {key} now", re.compile("Zr3")) == []
    assert spans("1234567890123456789012345") == []
    assert spans("onthtionwhonattionnderstand") == []


def test_random_strings_joined_to_known_secrets_are_found():
    key, digits = "q9Zr3Lk8Vx2Wm7Tb5Yc1Hd6Pf4Ng0Js", "0a1b2c3d" * 4
    assert spans(f"AKIAABCDEFGHIJKL/{key}") == [("access", "AKIAABCDEFGHIJKL"), ("entropy", f"/{key}")]
    assert spans(f"{key}_{digits}-{key}") == [("entropy", f"{key}_"), ("hex", digits), ("entropy", f"-{key}")]
    assert spans(f"client_secret={key}") == [("assign", f"secret={key}")]


@pytest.mark.parametrize("text", [
    "https://www.bakery.com/blog/2019/how-to-bake-sourdough-bread",
    "/usr/local/lib/python3/site-packages/numpy/core",
    "/home/anna/projects/web-shop/src/main/java/OrderServiceTest2.java",
    "getUserAccountDetailsV2Response",
    "MAX_CONNECTION_RETRIES_V2 = read_environment_variable_2(x)",
    "https://news.example.org/2024/03/17/city-council-approves-new-budget-for-2025",
    "utm_source=newsletter_2024-spring_campaign",
    "AbstractSingletonProxyFactoryBean3",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
])
def test_addresses_paths_and_identifiers_are_no_secrets(text):
    assert spans(text, re.compile("|".join(secrets.ALLOWED))) == []


def test_keys_are_found_beside_words_and_allowed_strings():
    key, allowed = "q9Zr3Lk8Vx2Wm7Tb5Yc1Hd6", re.compile("|".join(secrets.ALLOWED))
    for text in (f"{key}_EXAMPLE", f"static/files/{key}", f"session-{key}-backup", f"0123456789-{key}"):
        assert [key in found for _, found in spans(text, allowed)] == [True], text


@pytest.mark.parametrize("letters, length", [
    (string.ascii_letters + string.digits, 24), (string.ascii_letters + string.digits + "+/", 40),
    (string.ascii_letters + string.digits + "-_", 32), (string.ascii_lowercase + string.digits, 32),
    (string.ascii_uppercase + "234567", 32),
])
def test_most_random_keys_are_found(letters, length):
    draw = random.Random(7)
    keys = ["".join(draw.choices(letters, k=length)) for _ in range(1000)]
    assert sum(bool(spans(f"the key {key} is new")) for key in keys) >= 950


def test_window_entropy_matches_counting_anew():
    import math
    from collections import Counter

    text = "aaaaaaaaaaaaaaaaaaaaaq9Zr3Lk8Vx2Wm7Tb5Yc1Hd6aaaaaaaaaaaaaaaaaaaaaaa"
    high = []
    for i in range(len(text) - 19):
        n = Counter(text[i:i + 20]).values()
        if -sum(x / 20 * math.log2(x / 20) for x in n) >= 3.7 - 1e-9:
            high.append(i)
    assert secrets.random_stretch(text, 3.7) == (high[0], high[-1] + 20)


def test_columns_and_redaction(spark):
    text = "a token=abcdefgh1 b"
    docs = spark.createDataFrame(
        [(1, text, "x"), (1, text, "x"), (2, None, None), (3, "", "y")], "doc_id long, text string, secrets string")
    rows = {r.doc_id: r for r in secrets.scan_secrets(docs).select("doc_id", "secrets.*").collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex, rows[1].spans) == (1, 0, 0, "assign:2:17")
    assert rows[1].base_sha256 == hashlib.sha256(b"assign:2:17").hexdigest()
    assert rows[2].base_sha256 == rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text or "-") for r in clean.collect()) == [
        (1, "a [secret] b"), (1, "a [secret] b"), (2, "-"), (3, "-")]
    assert secrets.scan_secrets(docs.limit(0)).count() == 0

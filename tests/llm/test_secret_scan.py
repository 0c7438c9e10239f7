"""Tests for secret scanning. All keys, passwords and digests here are synthetic."""

import hashlib
import random
import re
import string
import uuid
from collections import Counter

import pyarrow as pa
import pytest

from almoner.llm.queries import secret_spans
from almoner.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from almoner.llm.vocabularies import load_tiktoken
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_dir, documents
from tests.support import rows

RANDOM_KEY = "q7Zx2LmV9rTb4KwY8nHc3JdF"
SECRET_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def encoding():
    return load_tiktoken(SecretScanner.vocabulary)


def find_known_secret_spans(text: str) -> list[str]:
    rules = [
        ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(1), rule_index, f"{kind}:{match.start(1)}:{match.end(1)}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_known_secret_formats_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "😀",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "\n",
    ]
    fragments.append(RANDOM_KEY)
    records = [
        (n, "".join(rng.choices(fragments, k=80))) for n in range(300)
    ] + EDGE_CASE_ROWS
    actual = secret_spans(
        spark, write_data_dir(tmp_path, documents=documents(spark, records))
    ).collect()
    expected = Counter()
    for doc_id, text, *_ in records:
        spans = ",".join(find_known_secret_spans(text or ""))
        counts = map(spans.count, ("assign", "access", "hex"))
        expected[
            doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans
        ] += 1
    assert (
        Counter(
            (*row[:5], re.sub(r"random:\d+:\d+,?", "", row.spans).rstrip(","))
            for row in actual
        )
        == expected
    )
    assert all(
        any(row[f"n_{kind}"] for row in actual)
        for kind in ("assign", "access", "hex", "random")
    )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_strings(encoding, alphabet):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=rng.randint(24, 60)))
        for _ in range(500)
    ]
    assert sum(SecretScanner().is_random(key, encoding) for key in keys) >= 495


@pytest.mark.parametrize(
    "harmless",
    [
        str(uuid.UUID(int=random.Random(3).getrandbits(128))),
        "/objects/" + hashlib.sha1(b"a").hexdigest(),
        hashlib.sha256(b"a").hexdigest().upper(),
        "sha256-ypeBEsobvcr6wjGzmiPcTaeG7/gUfE5yuYB3ha/uSLs=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "84739201847362519384756",
        "AbstractSingletonProxyFactoryBean",
        "XKB_CTX_NO_DFLT_RMLVO_V2",
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONS",
    ],
)
def test_digests_identifiers_and_words_are_not_random(encoding, harmless):
    assert not SecretScanner().is_random(harmless, encoding)


@pytest.mark.parametrize(
    ("symbols", "lengths", "least"), [("", (16, 19), 495), ("!#$%&*@^~", (20, 60), 475)]
)
def test_short_and_punctuated_keys_are_covered_by_single_span(
    encoding, symbols, lengths, least
):
    rng = random.Random(4)
    alphabet = string.ascii_letters + string.digits + symbols
    keys = ["".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(500)]
    actual = SecretScanner().scan(
        pa.array([f"é ({key}), so" for key in keys]), encoding
    )
    assert (
        sum(spans == [("random", 3, 3 + len(key))] for key, spans in zip(keys, actual))
        >= least
    )


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
def test_short_alphabetic_keys_are_classified_by_chars_per_token_and_vowel_ratio(
    encoding, letters
):
    rng = random.Random(5)
    keys = ["".join(rng.choices(letters, k=rng.randint(16, 19))) for _ in range(500)]
    expected = [
        len(key) / len(encoding.encode(key)) < 1.9
        and len(re.findall("[aeiou]", key)) / len(key) <= 1 / 3
        for key in map(str.lower, keys)
    ]
    actual = SecretScanner().scan(pa.array([f"key {key}." for key in keys]), encoding)
    assert actual == [
        [("random", 4, 4 + len(key))] * is_key for key, is_key in zip(keys, expected)
    ]
    assert sum(expected) > 375


def test_does_not_flag_words_code_or_url_around_key(encoding):
    benign_text = "einpfauaueinchpf self.getValue(rowCount,1) jo.doe77@mail.example.org 2024-03-09T10:11:12Z"
    actual = SecretScanner().scan(
        pa.array([benign_text, f"http://a.example/?k={RANDOM_KEY}"]), encoding
    )
    assert actual == [[], [("random", 20, 44)]]


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_content(spark):
    text_with_secrets = f'é token = "{"0f" * 20}" and {RANDOM_KEY}.'
    docs_df = documents(spark, [(1, text_with_secrets), *EDGE_CASE_ROWS])
    expected_df = documents(
        spark, [(1, 'é token = "[SECRET]" and [SECRET].'), *EDGE_CASE_ROWS]
    )
    assert rows(redact_secrets(docs_df)) == rows(expected_df)
    assert find_secrets(docs_df).first().secrets == [
        ("assign", 11, 51),
        ("hex", 11, 51),
        ("random", 57, 81),
    ]

"""Detect credentials in text using known patterns and a characters-per-token heuristic for random strings.

A BPE vocabulary has long tokens for natural text, so words and names average three or more characters per
token. A random key matches no long tokens and is split into tokens of one or two characters.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import sanitize_text
from almoner.llm.tasks import map_texts
from almoner.llm.vocabularies import load_tiktoken

RANDOM_KIND = "random"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose ``group`` captures a secret of at least ``min_length`` characters. Must also be RE2-compatible."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Strings that tokenize poorly but are not credentials.
ALLOWLIST_PATTERNS = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    *(
        rf"[0-9a-f]{{{n}}}|[0-9A-F]{{{n}}}" for n in (32, 40, 56, 64, 96, 128)
    ),  # MD5, SHA-1 and SHA-2 digests
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}={0,2}",  # subresource integrity digest
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULID
    r"[0-9][0-9TZ]*",  # number or timestamp
)
_ALLOWLIST_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(ALLOWLIST_PATTERNS)})(?![A-Za-z0-9])"
)
# Words joined by separators: snake_case, CONSTANT_NAMES, page-slugs and paths.
_NAME_PART = r"(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})[0-9]{0,4}"
_IDENTIFIER = re.compile(rf"[-+/_]*+(?:{_NAME_PART}(?:[-+/_=]++|$))*+")
# In languages the vocabulary does not cover, words this long can tokenize as poorly as keys, but have more vowels.
_SHORT_WORD = re.compile(r"[A-Za-z][a-z]{,18}|[A-Z]{,19}")

# Characters that delimit a value in prose and code.
_DELIMITERS = "\"'`()[]{}<>,;:=."
_OTHER_PUNCTUATION = re.compile(r"[^A-Za-z0-9+/_-]")
_ESCAPE_OR_PUNCTUATION = re.compile(
    r"\\(?:[xuU][0-9a-fA-F]+|[0-7]+|[nrt])|%[0-9A-F]{2}|[^A-Za-z0-9]"
)
_CHAR_CLASS_TRANSITION = re.compile(
    r"[a-z](?=[A-Z])|[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|(?<=[A-Z])[A-Z](?=[a-z])"
)


@dataclass(frozen=True)
class SecretScanner:
    """Scanner for known secret patterns and random-looking strings.

    A run of at least ``min_length`` base64 or base64url characters is flagged as random if it averages fewer than
    ``min_ratio`` characters per token. Runs of any non-whitespace ASCII are also flagged if their alphanumeric
    content is below that ratio and switches character class frequently.
    """

    vocabulary: str = "byte_bpe_50k.tiktoken"
    min_length: int = 16
    min_ratio: float = 1.9
    known_forms: tuple[SecretPattern, ...] = SECRET_PATTERNS

    def scan(self, texts: pa.Array, encoding: tiktoken.Encoding) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by ``known_forms`` order."""
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for rule in self.known_forms:
            for row, matches in _iter_matches(texts, rule.pattern):
                spans = (match.span(rule.group) for match in matches)
                findings[row] += [
                    Span(rule.kind, start, end)
                    for start, end in spans
                    if end - start >= rule.min_length
                ]
        for row, matches in _iter_matches(
            texts, rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        ):
            known_spans = {span[1:] for span in findings[row]}
            candidates = (match for match in matches if match.span() not in known_spans)
            findings[row] += [
                Span(RANDOM_KIND, *match.span())
                for match in candidates
                if self.is_random(match[0], encoding)
            ]
        for row, matches in _iter_matches(texts, rf"[!-~]{{{self.min_length},}}"):
            findings[row] = self._with_punctuated_keys(findings[row], matches, encoding)
        return [sorted(spans, key=lambda span: span.start) for spans in findings]

    def is_random(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        """Check whether a candidate looks random after removing allowlisted substrings such as digests and numbers."""
        stripped = _ALLOWLIST_REGEX.sub("", candidate)
        if (
            len(stripped) < self.min_length
            or _IDENTIFIER.fullmatch(stripped)
            or _is_pronounceable(stripped)
        ):
            return False
        if (
            stripped.isalpha() and stripped.isupper()
        ):  # Vocabularies have few long uppercase tokens.
            stripped = stripped.lower()
        return self._tokenizes_badly(stripped, encoding)

    def _with_punctuated_keys(
        self,
        spans: list[Span],
        matches: Iterator[re.Match],
        encoding: tiktoken.Encoding,
    ) -> list[Span]:
        """Return ``spans`` plus any keys containing punctuation, each replacing the random spans inside it.

        A match that contains both delimiters and an already detected secret is skipped: it is the surrounding
        assignment, URL or function call rather than a key.
        """
        keys, covered, replaced = [], None, bytearray()
        for match in matches:
            key = match[0].lstrip(_DELIMITERS).rstrip(_DELIMITERS + "!?")
            if not self._is_punctuated_key(key, encoding):
                continue
            if covered is None:
                covered, replaced = bytearray(len(match.string)), bytearray(
                    len(match.string)
                )
                for _, start, end in spans:
                    covered[start:end] = b"\1" * (end - start)
            start = match.start() + match[0].index(key)
            end = start + len(key)
            if 1 not in covered[start:end] or set(key).isdisjoint(_DELIMITERS):
                keys.append(Span(RANDOM_KIND, start, end))
                replaced[start:end] = b"\1" * len(key)
        return (
            [
                span
                for span in spans
                if span.kind != RANDOM_KIND or not replaced[span.start]
            ]
            + keys
            if keys
            else spans
        )

    def _is_punctuated_key(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        """Check for a key with punctuation. Code also tokenizes poorly, but has fewer case and digit transitions."""
        if not _OTHER_PUNCTUATION.search(candidate):
            return False
        stripped = _ALLOWLIST_REGEX.sub("", candidate)
        parts = _ESCAPE_OR_PUNCTUATION.split(stripped)
        content = "".join(parts)
        n_transitions = len(_CHAR_CLASS_TRANSITION.findall(" ".join(parts)))
        looks_random = 2 * len(content) >= self.min_length and n_transitions >= max(
            3, len(content) / 7
        )
        return looks_random and self._tokenizes_badly(content, encoding)

    def _tokenizes_badly(self, text: str, encoding: tiktoken.Encoding) -> bool:
        # BPE merging takes superlinear time, so tokenize long strings in chunks.
        n_tokens = sum(
            len(encoding.encode_ordinary(text[i : i + 1024]))
            for i in range(0, len(text), 1024)
        )
        return len(text) < self.min_ratio * n_tokens


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column of ``kind, start, end`` spans, using code point offsets with an exclusive end.

    Spans of different kinds may overlap. Null or empty text has no spans. Each row is scanned independently,
    regardless of id or length, without a shuffle. Any existing ``secrets`` column is replaced. Empty input returns
    an empty DataFrame.
    """
    spark = documents.sparkSession
    encoding = spark.sparkContext.broadcast(load_tiktoken(scanner.vocabulary))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts, encoding.value), _SPANS_TYPE)

    return_type = "array<struct<kind string, start long, end long>>"
    return documents.withColumn(
        "secrets", map_texts(spark, scan_batch, return_type, sanitize_text())
    )


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans. Nulls and other columns are unchanged."""
    spark = documents.sparkSession
    encoding = spark.sparkContext.broadcast(load_tiktoken(scanner.vocabulary))

    def redact_batch(texts: pa.Array) -> pa.Array:
        findings = scanner.scan(texts, encoding.value)
        redacted = [
            _mask_spans(texts[row].as_py(), spans, mask)
            for row, spans in enumerate(findings)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, findings), pa.bool_()),
            pa.array(redacted, texts.type),
        )

    redacted_text = map_texts(spark, redact_batch, "string", sanitize_text())
    return documents.withColumn("text", F.when(F.isnotnull("text"), redacted_text))


def _is_pronounceable(candidate: str) -> bool:
    return bool(_SHORT_WORD.fullmatch(candidate)) and 3 * sum(
        map(candidate.lower().count, "aeiou")
    ) > len(candidate)


def _iter_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield ``(row, matches)`` per matching text. An RE2 prefilter avoids converting other texts to Python strings."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, compiled.finditer(texts[row].as_py())


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]

"""Allow or block pages by URL, using a trie over reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.frames import unpack_struct
from almoner.llm.tasks import ship_library
from almoner.sources.scratch import materialize

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_RULE_LENGTH = 2048
_MATCH_TYPE = pa.struct(
    {
        "host_length": pa.int32(),
        "path_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_MATCH_DDL = "struct<host_length int, path_length int, verdict string, rule string>"


@dataclass(frozen=True)
class UrlRule:
    """Matches a lowercase ``host`` and all its subdomains, for URLs whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"A rule needs allow or block, a host, and a path that is empty or starts with /: {self}"
            )
        if len(self.host) + len(self.path) > _MAX_RULE_LENGTH:
            raise ValueError(
                f"A rule for {self.host[:80]} has over {_MAX_RULE_LENGTH} characters."
            )


class Match(NamedTuple):
    """A rule match, ordered by precedence: longer host, then longer path, then block over allow."""

    host_length: int
    path_length: int
    verdict: Verdict
    rule: str


@dataclass(slots=True)
class _TrieNode:
    """A node keyed by host labels, then ``/``, then full path segments. A rule's last segment matches as a prefix."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    endings: dict[str, Match] = field(default_factory=dict)
    longest_ending: int = -1

    def descend(self, keys: Iterable[str]) -> Iterator[_TrieNode]:
        """Yield the nodes along ``keys``, stopping at the first missing child."""
        node = self
        for key in keys:
            if (node := node.children.get(key)) is None:
                return
            yield node


class RuleTrie:
    """Finds the longest matching rule. Lookup time depends on the URL, not on the number of rules."""

    def __init__(self, rules: Iterable[UrlRule]):
        self._root = _TrieNode()
        for rule in rules:
            *segments, last_segment = rule.path.split("/")
            node = self._root
            for key in (*reversed(rule.host.split(".")), "/", *segments):
                node = node.children.setdefault(key, _TrieNode())
            match = Match(
                len(rule.host), len(rule.path), rule.verdict, rule.host + rule.path
            )
            node.endings[last_segment] = max(
                match, node.endings.get(last_segment, match)
            )
            node.longest_ending = max(node.longest_ending, len(last_segment))

    def longest_match(self, host: str, path: str) -> Match | None:
        """Return the best match, if any. Rules are visited in increasing precedence, so the last match is kept."""
        best_match, segments = None, path.split("/")
        for host_node in self._root.descend(reversed(host.split("."))):
            for node, segment in zip(host_node.descend(["/", *segments]), segments):
                for length in range(min(node.longest_ending, len(segment)) + 1):
                    best_match = node.endings.get(segment[:length], best_match)
        return best_match


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: Verdict = "allow",
    rules_per_trie: int = 200_000,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the longest matching ``rule`` and its ``verdict``.

    The host is lowercased but otherwise unchanged. If no rule matches it, ``rule`` is null and the verdict comes
    from the host without user info, port and trailing dot, so that these cannot bypass a block. If that has no
    match either, the verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path. Rows
    are evaluated independently, and existing columns with these four names are replaced. Empty input gives
    empty output.

    Each trie is broadcast and holds at most ``rules_per_trie`` rules. Longer lists take one pass per trie.
    """
    url = F.make_valid_utf8("url")
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    null_match = F.lit(None).cast(_MATCH_DDL)
    evaluated = pages.select(
        F.struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    evaluated = evaluated.withColumns({"written": null_match, "bare": null_match})
    bare_host = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    for batch_index, rule_batch in enumerate(batched(rules, rules_per_trie)):
        evaluated = materialize(evaluated) if batch_index else evaluated
        raw_match, bare_match = _find_longest_matches(
            pages.sparkSession,
            RuleTrie(rule_batch),
            F.col("host"),
            F.nullif(bare_host, "host"),
        )
        evaluated = evaluated.withColumns(
            {
                "written": F.greatest("written", raw_match),
                "bare": F.greatest("bare", bare_match),
            }
        )
    verdict = F.coalesce("written.verdict", "bare.verdict", F.lit(default))
    evaluated = evaluated.withColumns(
        {"rule": F.col("written.rule"), "verdict": verdict}
    )
    return unpack_struct(evaluated, "page", "host", "path", "rule", "verdict")


def _find_longest_matches(
    spark: SparkSession, trie: RuleTrie, *hosts: Column
) -> list[Column]:
    """Return one column per host expression, holding the longest match for that host and the ``path`` column."""
    ship_library(spark)
    broadcast_trie = spark.sparkContext.broadcast(trie)

    @F.arrow_udf(_MATCH_DDL)
    def longest_match(host: pa.Array, path: pa.Array) -> pa.Array:
        find_match = broadcast_trie.value.longest_match
        return pa.array(
            [
                find_match(*url) if url[0] else None
                for url in zip(host.to_pylist(), path.to_pylist())
            ],
            _MATCH_TYPE,
        )

    return [longest_match(host, "path") for host in hosts]

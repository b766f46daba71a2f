"""Allow or block URLs using a broadcast trie of host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract, translate

from holdfast.runtime import limit_arrow_batch_size, broadcast_factory

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers longer rules, then longer hosts, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == "block"


@dataclass(slots=True)
class _TrieNode:
    """A node whose edges are host labels right to left, then path segments with a trailing slash.

    A rule's path can end mid-segment, so rules are keyed by that final segment prefix.
    """

    children: dict[str, _TrieNode] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)


class UrlTrie:
    """A trie for longest-match URL lookups, in time independent of the number of rules."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self._root, self._longest_stub = _TrieNode(), 0
        for rule in rules:
            rule = rule._replace(host=rule.host.translate(_LOWER_CASE))
            node, (*segments, prefix) = self._root, rule.path.split("/")
            for edge in [*reversed(rule.host.split(".")), *(f"{s}/" for s in segments)]:
                node = node.children.setdefault(edge, _TrieNode())
            node.rules[prefix] = max(
                node.rules.get(prefix, rule), rule, key=UrlRule.precedence
            )
            self._longest_stub = max(self._longest_stub, len(prefix))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """Return the highest-precedence rule matching a URL, or None."""
        return max(
            self._matches(host, path.split("/")), key=UrlRule.precedence, default=None
        )

    def _matches(self, host: str, segments: list[str]) -> Iterator[UrlRule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            node = host_node = host_node.children.get(label)
            if host_node is None:
                return
            for segment in segments:
                if node.rules:
                    prefixes = (
                        segment[:n]
                        for n in range(min(len(segment), self._longest_stub) + 1)
                    )
                    yield from filter(None, map(node.rules.get, prefixes))
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow", url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and the `verdict` to every row, without a shuffle.

    The host follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and the path runs
    from there up to `?` or `#`. Both are empty for a null URL or one without `://`. If no rule
    matches, `rule` is null and the verdict is `default`. Existing columns with these names are
    overwritten, and duplicate rows are preserved. The rules are broadcast after a size check.
    """
    rules = [UrlRule(*rule) for rule in rules]
    if not {default, *(rule.verdict for rule in rules)} <= set(VERDICTS):
        raise ValueError(f"A verdict is one of {VERDICTS}")
    limit_arrow_batch_size(pages.sparkSession)
    get_trie = broadcast_factory(pages.sparkSession, partial(UrlTrie, rules))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(get_trie().longest_match, hosts.to_pylist(), paths.to_pylist())
        )
        names = pa.array(
            [rule and rule.host + rule.path for rule in matches], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])

    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    decision = match_rules(host, path)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )

"""Column expressions for visit text, hash fingerprints and term matching."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    when,
    xxhash64,
)


def visit_text() -> Column:
    """Concatenate title and description, always with a space between. Nulls count as empty."""
    empty = lit("")
    return concat(coalesce("title", empty), lit(" "), coalesce("description", empty))


def fingerprint(*cols: Column | str) -> list[Column]:
    """Return two 64-bit hashes, so a shuffle moves 16 bytes instead of the full values.

    The probability of any collision on both hashes is about 1e-15 for a trillion distinct values.
    """
    return [xxhash64(lit(seed), *cols) for seed in (1, 2)]


def contains_any_term(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any term as a whole ASCII word, ignoring ASCII case."""
    alternatives = "|".join(re.escape(term) for term in terms)
    return text.rlike(f"(?i)(?<![a-z0-9])(?:{alternatives})(?![a-z0-9])")


def mentioned_topics(
    text: Column, terms_by_topic: Mapping[str, Iterable[str]]
) -> Column:
    """Return an array of the topics with at least one matching term in the text."""
    matches = [
        when(contains_any_term(text, terms), topic)
        for topic, terms in terms_by_topic.items()
    ]
    return array_compact(array(*matches))

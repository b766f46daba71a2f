"""Test substring deduplication and suffix ordering against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, repeats
from holdfast.llm.arrays import text_bytes
from holdfast.llm.phrases import PrefixFreeParser, suffix_ranks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    replace_random_words,
    generate_long_text,
    generate_text,
)
from tests.support import load


def reference_remove_repeats(texts, min_length):
    """Yield the removed spans and retained bytes of each text, using brute-force deduplication."""
    seen = set()
    for raw in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - min_length + 1):
            if (substring := raw[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )


def generate_overlapping_texts():
    rng = random.Random(5)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 9)
    texts = [replace_random_words(rng, passage, 3) for _ in range(30)]
    for _ in range(120):
        start = rng.randrange(300)
        excerpt = rng.choice([line, passage[start : start + rng.randrange(70, 130)]])
        texts.append(f"{generate_text(rng, 9, 2)}{excerpt}{generate_text(rng, 9, 2)}")
    texts += [
        "ab" * 400,
        "x" * 99,
        "x" * 100,
        "x" * 101,
        line * 9,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=1, max_size=90), min_size=1, max_size=5))
def test_suffix_ranks_sort_all_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    ranks = suffix_ranks(*text_bytes(pa.array(texts)))
    distinct = sorted(set(suffixes))
    assert np.unique(ranks, return_inverse=True)[1].tolist() == [
        *map(distinct.index, suffixes)
    ]


@pytest.mark.parametrize("depth", [6, 20, 100])
def test_prefix_free_parsing_preserves_suffix_order(depth):
    parser = PrefixFreeParser(depth)
    texts = [text for text in generate_overlapping_texts() if len(text or "") >= depth]
    data, offsets = text_bytes(pa.array(texts))
    starts, counts, _ = parser.phrases(data, offsets)
    assert counts.sum() == len(data) - len(texts) * (depth - 1)
    excerpts = [
        data[pos : pos + n + depth - 1].tobytes() for pos, n in zip(starts, counts)
    ]
    data, offsets = text_bytes(pa.array(excerpts))
    suffixes, equals_previous = parser.suffix_order(data, offsets)
    prefixes = [data[pos : pos + depth].tobytes() for pos in suffixes]
    assert equals_previous.tolist() == [
        False,
        *map(bytes.__eq__, prefixes, prefixes[1:]),
    ]
    assert np.count_nonzero(~equals_previous) == len(set(prefixes))
    triggers = parser._rolling_hashes(data) <= parser._threshold
    n_windows = depth - parser.window + 1
    triggered = [
        s for s, pos in zip(prefixes, suffixes) if triggers[pos : pos + n_windows].any()
    ]
    assert triggered and triggered == sorted(triggered)


@pytest.mark.parametrize(
    ("length", "crowded"), [(100, False), (100, True), (17, False)]
)
def test_remove_repeats_matches_reference(spark, monkeypatch, length, crowded):
    texts = generate_overlapping_texts()
    if crowded:
        monkeypatch.setattr(repeats, "HOT_TRIGGER_EXCERPTS", 5)
        monkeypatch.setattr(repeats, "BUCKET_EXCERPTS", 20)
    else:
        texts += [generate_long_text(), generate_long_text()[400_000:500_000]]
    rows = by_id(repeats.remove_repeats(make_documents_df(spark, texts), length))
    actual = [
        ([tuple(span.values()) for span in row["removed"]], row["kept"]) for row in rows
    ]
    assert actual == list(reference_remove_repeats(texts, length))


def test_strip_repeats_preserves_columns_utf8_boundaries_and_one_copy_of_duplicates(
    spark,
):
    texts = ["abcdefé", "abcdefé", "abcdefè!", None, "abcdef?"]
    ids = [1, 1, 2, 3, None]
    documents_df = make_documents_df(spark, texts, ids=ids)
    stripped_df = repeats.strip_repeats(documents_df, 6)
    assert stripped_df.columns == documents_df.columns
    texts = [row["text"] for row in by_id(stripped_df)]
    assert (sorted(texts[:2]), texts[2:]) == (["", "abcdefé"], ["!", None, "?"])


@pytest.mark.parametrize("texts", [[], [None, "short"]])
def test_remove_repeats_handles_empty_input_and_short_texts(spark, texts):
    rows = by_id(repeats.remove_repeats(make_documents_df(spark, texts)))
    assert [row["kept"].decode() for row in rows] == [text or "" for text in texts]


def test_repeated_passages_job_matches_reference(spark, medium_data):
    texts = load(medium_data, "documents").sort_values("doc_id")["text"]
    rows = by_id(jobs.repeated_passages(spark, medium_data))
    for row, (spans, retained) in zip(
        rows, reference_remove_repeats(texts, 100), strict=True
    ):
        assert (row["n_spans"], row["n_bytes"] - row["n_removed"]) == (
            len(spans),
            len(retained),
        )
        assert row["kept_sha256"] == hashlib.sha256(retained).hexdigest()

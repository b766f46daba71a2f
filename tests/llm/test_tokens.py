"""Test token counting and byte-pair encoding against the reference tokenizer libraries."""

import hashlib
import json
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm import bpe, jobs, token_counts
from holdfast.llm.pretokens import LastSpaceSplitter, json_splitter, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_long_text,
)
from tests.support import load
from tests.work import recorded_work

JSON_TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [*"ab'sE1.<Σ \n\r\u00a0\u0301▁é語", "  ", "the", "<|endoftext|>"]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map(
    "".join
)


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@cache
def library(name):
    if name.endswith(".json"):
        return Tokenizer.from_buffer(read_tokenizer_file(name))
    return SentencePieceProcessor(model_proto=read_tokenizer_file(name))


def reference_token_ids(name, text):
    if name.endswith(".json"):
        return library(name).encode(text or "", add_special_tokens=False).ids
    return library(name).encode(text or "")


@cache
def batch_codec(name):
    return bpe._BatchCodec(read_tokenizer_file(name))


@cache
def piece_counter():
    return token_counts.SentencePieceCounter(
        read_tokenizer_file(jobs.COUNTING_TOKENIZER)
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(edge_case_texts, min_size=1, max_size=3))
def test_counts_per_pre_token_sum_to_full_text_count(texts):
    pre_tokens, indices, offsets = piece_counter().split(pa.array(texts))
    piece_counts = piece_counter().count(pre_tokens.to_pylist())
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = len(reference_token_ids(jobs.COUNTING_TOKENIZER, text))
        assert sum(piece_counts[index] for index in indices[start:end]) == expected


def test_splits_text_into_words_only_for_supported_tokenizers():
    assert piece_counter().split(pa.array(["a b a"]))[0].to_pylist() == [" a", " b"]
    for name in JSON_TOKENIZERS:
        config = json.loads(read_tokenizer_file(name))
        assert isinstance(json_splitter(config), LastSpaceSplitter)
        fallback_splitter = json_splitter(config | {"normalizer": {"type": "Strip"}})
        assert fallback_splitter.split(pa.array(["a b"]))[0].to_pylist() == ["a b"]


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, *JSON_TOKENIZERS])
def test_count_tokens_handles_edge_cases_and_duplicates(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "COMMON_PRE_TOKENS", 50)
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), "3 4 5", "twice", "twice", "no id"]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    counts = by_id(
        token_counts.count_tokens(make_documents_df(spark, texts, ids=ids), name)
    )
    assert [tuple(row.values()) for row in counts] == [
        (i, len((text or "").encode()), len(reference_token_ids(name, text)))
        for i, text in zip(ids, texts)
    ]


def test_shuffle_size_for_rare_pre_tokens_is_below_input_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(token_counts, "SAMPLE_DOCUMENTS", 1)
    rng = random.Random(6)
    name = jobs.COUNTING_TOKENIZER
    # Use random words so almost all pre-tokens are rare, and IDs spanning the full int64 range.
    words = ["".join(rng.choices("abcdefghé", k=6)) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(500)]
    ids = sorted(rng.randrange(-(2**63), 2**63) for _ in texts)
    documents_df = (
        make_documents_df(spark, texts, ids=ids).coalesce(2).localCheckpoint()
    )
    with recorded_work(spark, tmp_path) as metrics:
        counts = sorted(token_counts.count_tokens(documents_df, name).collect())
    assert counts == [
        (i, len(t.encode()), len(reference_token_ids(name, t)))
        for i, t in zip(ids, texts)
    ]
    assert metrics.shuffled_bytes < 0.6 * sum(row.n_bytes for row in counts)


def test_token_counts_job_matches_reference(spark, medium_data):
    texts = load(medium_data, "documents").sort_values("doc_id")["text"]
    expected = [
        len(reference_token_ids(jobs.COUNTING_TOKENIZER, text)) for text in texts
    ]
    counts = by_id(jobs.token_counts(spark, medium_data))
    assert [(r["n_tokens"], r["over_limit"]) for r in counts] == [
        (n, n > 4096) for n in expected
    ]


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=3))
def test_encoding_and_decoding_match_reference(name, texts):
    ids = batch_codec(name).encode(pa.array(texts))
    assert ids.to_pylist() == [reference_token_ids(name, text) for text in texts]
    expected = library(name).decode_batch(ids.to_pylist(), skip_special_tokens=False)
    assert batch_codec(name).decode(ids).to_pylist() == expected


@pytest.mark.parametrize("name", JSON_TOKENIZERS)
def test_encodes_concatenated_tokens_and_repeated_characters(name):
    rng = random.Random(2)
    tokens = sorted(
        token.removesuffix("</w>").lstrip("Ġ") for token in library(name).get_vocab()
    )
    texts = ["".join(rng.sample(tokens, 3)) for _ in range(20_000)]
    texts += [
        pattern * n for pattern in (*"aeo!.-=0", "ha", "lol") for n in range(1, 70)
    ]
    assert batch_codec(name).encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


def test_byte_level_round_trip_is_lossless_for_edge_cases_and_duplicates(spark):
    codec = bpe.BpeCodec(spark, "byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    documents_df = make_documents_df(spark, texts * 2, ids=[*range(len(texts))] * 2)
    round_trip_df = documents_df.withColumn("ids", codec.encode("text")).withColumn(
        "out", codec.decode("ids")
    )
    rows = by_id(round_trip_df)
    assert [row["out"] for row in rows] == [
        text or "" for text in texts for _ in range(2)
    ]
    assert all(
        row["ids"] == reference_token_ids("byte_bpe_50k.json", row["text"])
        for row in rows[::2]
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8():
    token_ids = pa.array(
        [None, [], [64, 99_999, None, -1, 65], [127]], pa.list_(pa.int32())
    )
    assert batch_codec("byte_bpe_50k.json").decode(token_ids).to_pylist() == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_bpe_round_trip_job_matches_reference(spark, medium_data):
    name = jobs.ENCODING_TOKENIZER
    texts = load(medium_data, "documents").sort_values("doc_id")["text"]
    for row, text in zip(
        by_id(jobs.bpe_round_trip(spark, medium_data)), texts, strict=True
    ):
        ids = reference_token_ids(name, text)
        decoded = library(name).decode(ids, skip_special_tokens=False)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    codec = bpe.BpeCodec(spark, jobs.ENCODING_TOKENIZER)
    assert by_id(token_counts.count_tokens(empty_df, jobs.COUNTING_TOKENIZER)) == []
    assert by_id(empty_df.withColumn("trip", codec.round_trip("text"))) == []


def test_reads_tokenizer_from_storage_uri(spark):
    base_uri = Path(os.environ["TOKENIZER_DIR"]).as_uri()
    assert read_tokenizer(spark, JSON_TOKENIZERS[0], base_uri) == read_tokenizer_file(
        JSON_TOKENIZERS[0]
    )

"""Byte-pair encoding (BPE) by dynamic programming over prefixes, plus decoding.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair's concatenated text yields the same pair. Of the tokens ending at a position, only
one is therefore compatible with the last token of the preceding prefix. An Aho-Corasick automaton
finds the candidates, a table stores the compatible token for each prefix, and backtracking from the
end recovers the encoding. No merges are applied, and the running time is linear in the word length.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Mapping
from functools import lru_cache, partial
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from holdfast.llm.arrays import list_array, counts_to_offsets, iter_slices, text_bytes
from holdfast.llm.pretokens import json_splitter, read_tokenizer
from holdfast.runtime import limit_arrow_batch_size, broadcast_factory

# Cache limits, totalling about 100 MB per Python worker.
PRE_TOKEN_CACHE_SIZE = 300_000
MAX_CACHED_PRE_TOKEN_LENGTH = 40
PAIR_CACHE_SIZE = 200_000

_SLICE_BYTES = 4 << 20

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))

# Byte-level tokens never contain a space, so it is safe to use as the end-of-word marker.
_WORD_END = " "


class PrefixEncoder:
    """Encodes single words with the merges of a byte-level BPE model."""

    def __init__(self, model: Mapping[str, Any]) -> None:
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(f"Expected a BPE model without any of {unsupported}")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [chr(code) for code in (*_PRINTABLE, *_UNICODE_TO_BYTE)]
        if not all(char in vocab and char + suffix in vocab for char in alphabet):
            raise ValueError(
                "Expected a byte-level vocabulary, with a token for every byte"
            )
        self._end = _WORD_END if suffix else ""
        id_to_text = {vocab[char]: char for char in alphabet}
        id_to_text |= {vocab[char + suffix]: char + self._end for char in alphabet}

        # `_origins` maps each token to (merge rank, left token, right token). Merges that are
        # always preempted by an earlier merge are unreachable and are skipped.
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = {token: (-1, token, token) for token in id_to_text}
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            (left, right), token = (vocab[part] for part in pair), vocab["".join(pair)]
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right], self._origins[token] = rank, (
                    rank,
                    left,
                    right,
                )
                id_to_text[token] = id_to_text[left] + id_to_text[right]

        self._automaton = ahocorasick.Automaton()
        for token, text in id_to_text.items():
            self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word written in the byte-level alphabet."""
        word += self._end
        last_tokens = [None] * len(word)
        is_compatible = self._compatible
        for end, match in self._automaton.iter(word):
            if last_tokens[end] is None:
                prev_end = end - match[1]
                if prev_end < 0 or is_compatible(last_tokens[prev_end][0], match[0]):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the boundary between two tokens would take priority.

        Undoes the merges next to the boundary in reverse order. Rank ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_edge = self._origins[left]
            right_rank, right_edge, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_edge
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_edge
            else:
                return True
        return False


class _BatchCodec:
    """Encodes and decodes Arrow arrays. `tokenizers` only normalizes and pre-tokenizes the text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._splitter = json_splitter(config)
        self._words = PrefixEncoder(config["model"])
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._remembered = lru_cache(PRE_TOKEN_CACHE_SIZE)(self._packed_ids)

        tokens = list(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
        )
        self._to_bytes = config["decoder"] is not None
        if self._to_bytes:
            tokens = [token and _token_bytes(token) for token in tokens]
        self._tokens = pa.array(tokens, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return pa.concat_arrays(
            [self._encode(texts[chunk]) for chunk in iter_slices(texts, _SLICE_BYTES)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            list_array(tokens, offsets), b"" if self._to_bytes else b" "
        )
        if not self._to_bytes:
            return joined.view(pa.string())
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        unique_pre_tokens, indices, offsets = self._splitter.split(texts)
        packed = [
            (
                self._remembered
                if len(p) <= MAX_CACHED_PRE_TOKEN_LENGTH
                else self._packed_ids
            )(p)
            for p in unique_pre_tokens.to_pylist()
        ]
        data, byte_offsets = text_bytes(
            pa.array(packed, pa.large_binary()).take(indices)
        )
        return list_array(data.view(np.int32), byte_offsets[offsets] // 4)

    def _packed_ids(self, pre_token: str) -> bytes:
        ids = []
        for part in self._added_pattern.split(pre_token):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    ids += self._words.encode(word)
        return array("i", ids).tobytes()


def _token_bytes(token: str) -> bytes:
    """Convert a byte-level token to bytes. Added tokens outside the alphabet fall back to UTF-8."""
    if all(code in _UNICODE_TO_BYTE or code in _PRINTABLE for code in map(ord, token)):
        return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
    return token.encode()


def _check_supported(config: Mapping[str, Any]) -> None:
    options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    )
    if any(token[option] for token in config["added_tokens"] for option in options):
        raise ValueError(f"Expected added tokens without any of {options}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("Expected a byte-level decoder, or none")


class BpeCodec:
    """Column functions that match the `tokenizers` library for a byte-level BPE tokenizer file.

    They do not add special tokens, truncate or pad. Each runs row by row without a shuffle, so
    duplicate rows and other columns have no effect. A null text or list is treated as empty.
    """

    def __init__(
        self, spark: SparkSession, tokenizer: str, folder: str | None = None
    ) -> None:
        tokenizer_json = read_tokenizer(spark, tokenizer, folder)
        _check_supported(json.loads(tokenizer_json))
        limit_arrow_batch_size(spark)
        self._codec = broadcast_factory(spark, partial(_BatchCodec, tokenizer_json))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Added tokens in the text map to their own ids."""
        get_codec = self._codec

        @arrow_udf("array<int>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            return get_codec().encode(texts)

        return encode_batch(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, keeping special tokens and skipping unknown ids."""
        get_codec = self._codec

        @arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return decode_batch(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF call, returning a struct of `ids` and `decoded`."""
        get_codec = self._codec

        @arrow_udf("ids array<int>, decoded string")
        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_codec().decode(ids)], ["ids", "decoded"]
            )

        return round_trip_batch(text)

"""Tokenizer file loading and pre-tokenization at boundaries that no token can span."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from holdfast.llm.arrays import binary_array, is_space, text_bytes

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Split pattern used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from a local directory or any storage that Spark supports."""
    path = f"{folder or os.environ[TOKENIZER_DIR_VARIABLE]}/{name}"
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


class Splitter:
    """Splits texts into pre-tokens that can be encoded independently without changing the tokens."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, each occurrence's index into them, and the text offsets."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        self._mark(data, is_boundary)
        # The byte after a text's last byte belongs to the next text, so it must not cause a split.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        encoded = binary_array(data, bounds).view(pa.string()).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    def _mark(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        """Mark the positions where a pre-token may start. The base class leaves texts unsplit."""


class SpaceRunSplitter(Splitter):
    """Splits before each run of spaces, for vocabularies whose tokens have only leading spaces."""

    def _mark(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        # 0x81 is the last byte of U+2581, which SentencePiece also treats as a space.
        is_boundary[1:-1] = (
            (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
        )


class LastSpaceSplitter(Splitter):
    """Splits before the last character of a whitespace run, unless an added token may follow."""

    def __init__(self, added_tokens: list[str]) -> None:
        self._may_follow = np.arange(256) > 0x20
        self._may_follow[
            [*_MULTIBYTE_SPACE_LEAD_BYTES, *(t.encode()[0] for t in added_tokens)]
        ] = False

    def _mark(self, data: np.ndarray, is_boundary: np.ndarray) -> None:
        space_positions = np.flatnonzero(is_space(data[:-1]))
        is_boundary[space_positions] = self._may_follow[data[space_positions + 1]]


def json_splitter(definition: Mapping[str, Any]) -> Splitter:
    """Return the finest-grained splitter known to be safe for a `tokenizers` definition."""
    normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
    first_step, *other_steps = _get_stage_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    added_tokens = definition["added_tokens"]
    splits_words = (
        first_step.get("pattern") == {"Regex": _WORD_PATTERN}
        and first_step["behavior"] == "Removed"
    )
    can_split = (
        all(
            step == _COLLAPSE_WHITESPACE or step["type"] in ("NFC", "Lowercase")
            for step in normalizers
        )
        and (
            splits_words
            and first_step["invert"]
            or first_step.get("use_regex")
            and not normalizers
        )
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and not any(step.get("add_prefix_space") for step in (first_step, *other_steps))
        and not any(
            t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
            for t in added_tokens
        )
    )
    return (
        LastSpaceSplitter([token["content"] for token in added_tokens])
        if can_split
        else Splitter()
    )


def _get_stage_steps(
    stage: Mapping[str, Any] | None, steps_key: str
) -> list[Mapping[str, Any]]:
    return stage.get(steps_key, [stage]) if stage else []

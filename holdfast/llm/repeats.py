"""Substring deduplication using suffix arrays built by prefix-free parsing.

The corpus is parsed into phrases (see `phrases`). An excerpt is one occurrence of a phrase plus the
trailing bytes needed to compare its suffixes. Equal substrings have the same closing trigger, so
suffix sorting can be partitioned by trigger.

1. Shuffle excerpt fingerprints by trigger. Every suffix of a duplicate excerpt is a duplicate, and
   an excerpt with a unique trigger has no duplicates. This resolves most of a repetitive corpus.
2. Extract the remaining excerpts and partition them by trigger into bounded buckets. In each
   bucket, combine the dictionary and parse suffix arrays so that equal substrings are adjacent.
3. Merge each document's duplicates into spans and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lag,
    last,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
)

from holdfast.functions.text import fingerprint
from holdfast.llm.arrays import (
    SLICE_BYTES,
    run_start_mask,
    hash_spans,
    iter_slices,
    text_bytes,
)
from holdfast.llm.corpus import with_unique_key
from holdfast.llm.phrases import PrefixFreeParser
from holdfast.runtime import limit_arrow_batch_size, materialize

BUCKET_EXCERPTS = 4_000
HOT_TRIGGER_EXCERPTS = 32_000

# A run is `count` substrings at consecutive byte offsets of document `key`, beginning at `start`.
_RUN = "key bigint, start bigint, count bigint"
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add `removed` (duplicate spans of each text's UTF-8 bytes) and `kept` (the remaining bytes).

    A byte is removed if it is part of a substring of length `min_bytes` that also occurs earlier,
    either in a document with a smaller id or at a lower offset in the same document. Substrings
    never cross documents. Spans are maximal, with a zero-based `start` and an exclusive `end`.

    Null text is treated as empty. Each row counts as a document, so duplicate rows are deduplicated
    against the first. Null ids sort last. Other columns are preserved, except that existing
    `removed` and `kept` columns are overwritten.
    """
    deduplicated = _remove_repeated_spans(documents, min_bytes, whole_characters=False)
    return _with_fields(
        deduplicated, removed=col("result.removed"), kept=col("result.kept")
    )


def strip_repeats(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Deduplicate like `remove_repeats`, but overwrite `text` and drop partial UTF-8 characters."""
    deduplicated = _remove_repeated_spans(documents, min_bytes, whole_characters=True)
    text = when(col("doc.text").isNotNull(), col("result.kept").cast("string"))
    return _with_fields(deduplicated, text=text)


def _with_fields(df: DataFrame, **columns: Column) -> DataFrame:
    doc = col("doc")
    for name, column in columns.items():
        doc = doc.withField(name, column)
    return df.select(doc.alias("doc")).select("doc.*")


def _remove_repeated_spans(
    documents: DataFrame, min_bytes: int, whole_characters: bool
) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    parser = PrefixFreeParser(min_bytes)
    keyed_docs = with_unique_key(documents)
    shared_excerpts = materialize(
        _find_shared_excerpts(keyed_docs.select("key", "doc.text"), parser)
    )

    # Repartition once so that both joins against the texts reuse the same shuffle.
    partitioned_docs = keyed_docs.repartition("key")
    runs = shared_excerpts.where("repeated").select("key", "start", "count")
    runs = runs.union(
        _find_duplicate_suffixes(
            partitioned_docs, shared_excerpts.where(~col("repeated")), parser
        )
    )
    runs_by_doc = runs.groupBy("key").agg(
        collect_list(struct("start", "count")).alias("runs")
    )

    @arrow_udf("removed array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans(docs: pa.Array, run_lists: pa.Array) -> pa.Array:
        texts = docs.field("text").cast(pa.binary()).fill_null(b"").to_pylist()
        removed = [
            _spans(doc_runs.values, min_bytes) if doc_runs.is_valid else []
            for doc_runs in run_lists
        ]
        kept = [
            _delete_spans(text, spans, whole_characters)
            for text, spans in zip(texts, removed)
        ]
        columns = [pa.array(removed, _SPANS), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["removed", "kept"])

    # Mark the UDF nondeterministic so that a downstream filter does not make Spark run it twice.
    result = remove_spans.asNondeterministic()("doc", "runs")
    return partitioned_docs.join(runs_by_doc, "key", "left").select(
        "doc", result.alias("result")
    )


def _spans(runs: pa.StructArray, substring_length: int) -> list[tuple[int, int]]:
    """Merge the substrings of disjoint runs into maximal byte spans."""
    starts, counts = (column.to_numpy() for column in runs.flatten())
    starts, ends = np.sort(starts), np.sort(starts + counts) + substring_length - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _delete_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    segments = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    if spans and whole_characters:
        segments = (segment.decode(errors="ignore").encode() for segment in segments)
    return b"".join(segments)


def _find_shared_excerpts(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return duplicate excerpts (`repeated`) and other excerpts that share a `trigger`."""
    # Sort so that the batches, and therefore the emitted rows, are identical on task retries.
    excerpts = texts.sortWithinPartitions("key").mapInArrow(
        partial(_fingerprint_excerpts, parser),
        f"route bigint, content bigint, {_RUN}, crowded_trigger bigint",
    )
    route_window = Window.partitionBy("route").orderBy("content", "key", "start")
    full_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content = col("content")
    shared_trigger = col("crowded_trigger")
    is_duplicate = content.isNull() | content.eqNullSafe(
        lag(content).over(route_window)
    )
    contents_differ = (
        ~first(content).over(full_window).eqNullSafe(last(content).over(full_window))
    )
    trigger = when(~col("repeated"), coalesce(shared_trigger, "route"))
    return (
        excerpts.withColumns(
            {
                "repeated": is_duplicate,
                "varied": contents_differ | shared_trigger.isNotNull(),
            }
        )
        .where((col("repeated") | col("varied")) & (col("count") > 0))
        .select("key", "start", "count", "repeated", trigger.alias("trigger"))
    )


def _fingerprint_excerpts(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fingerprint the excerpts of sorted documents and assign each a partition key (`route`).

    To limit skew, a batch emits at most one row per key. The default key is the trigger hash.
    Duplicates within the batch need no further comparison, so they get a salted key and null
    content. If a trigger has several distinct excerpts in the batch, they are keyed by content hash
    instead, and an empty run is emitted under the trigger to mark it as shared.
    """
    for batch in batches:
        parts = list(_parse_batch(parser, batch))
        if not parts:
            continue
        columns = [np.concatenate(column).view(np.int64) for column in zip(*parts)]
        order = np.lexsort((columns[1], columns[0]))
        triggers, contents, keys, starts, counts = (column[order] for column in columns)
        is_group_start = run_start_mask(triggers)
        is_first_seen = is_group_start | run_start_mask(contents)
        group_ids = np.cumsum(is_group_start)
        shares_trigger = (
            is_first_seen & (np.bincount(group_ids[is_first_seen]) > 1)[group_ids]
        )
        salted_keys = contents + order + (keys << 32)
        excerpts = {
            "route": np.select(
                [shares_trigger, is_first_seen], [contents, triggers], salted_keys
            ),
            "content": pa.array(contents, mask=~is_first_seen),
            "key": keys,
            "start": starts,
            "count": counts,
            "crowded_trigger": pa.array(triggers, mask=~shares_trigger),
        }
        yield pa.record_batch(excerpts)
        markers = excerpts | {
            "route": triggers,
            "content": triggers,
            "count": 0 * counts,
        }
        yield pa.record_batch(markers).filter(shares_trigger & is_group_start)


def _parse_batch(
    parser: PrefixFreeParser, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each excerpt's trigger hash, content hash and run. Long texts are parsed in chunks."""
    overlap = parser.depth - 1
    texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
    chunks = pa.array(
        [
            (key, start, text[start : start + SLICE_BYTES + overlap])
            for key, text in zip(batch["key"].to_pylist(), texts)
            for start in range(0, len(text) - overlap, SLICE_BYTES)
        ],
        pa.struct({"key": pa.int64(), "low": pa.int64(), "text": pa.large_binary()}),
    )
    for row_slice in iter_slices(chunks.field("text")):
        keys, chunk_starts, chunk_texts = chunks[row_slice].flatten()
        data, offsets = text_bytes(chunk_texts)
        starts, counts, triggers = parser.phrases(data, offsets)
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        yield (
            hash_spans(data, triggers, triggers + parser.window),
            hash_spans(data, starts, starts + counts + overlap),
            keys.to_numpy()[chunk_indices],
            starts - offsets[chunk_indices] + chunk_starts.to_numpy()[chunk_indices],
            counts,
        )


def _find_duplicate_suffixes(
    partitioned_docs: DataFrame, candidates: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Return the runs of substrings in the candidate excerpts that have an earlier occurrence."""
    num_candidates = candidates.count()
    triggers = candidates.groupBy("trigger").agg(
        (count("*") > HOT_TRIGGER_EXCERPTS).alias("hot")
    )
    hot_triggers = materialize(triggers.where("hot"))
    bucket = when(
        col("hot").isNull(), pmod("trigger", lit(num_candidates // BUCKET_EXCERPTS + 1))
    )
    candidates_by_doc = (
        candidates.join(hot_triggers, "trigger", "left")
        .groupBy("key")
        .agg(
            collect_list(struct("start", "count", bucket.alias("bucket"))).alias("runs")
        )
    )
    excerpts = partitioned_docs.join(candidates_by_doc, "key").mapInArrow(
        partial(_extract_excerpts, parser.depth),
        "bucket bigint, key bigint, start bigint, bytes binary",
    )
    runs = (
        excerpts.where(col("bucket").isNotNull())
        .groupBy("bucket")
        .applyInArrow(lambda table: _find_duplicates_in_bucket(parser, table), _RUN)
    )
    if hot_triggers.count():
        runs = runs.union(
            _find_duplicates_by_string(
                excerpts.where(col("bucket").isNull()), parser.depth
            )
        )
    return runs


def _extract_excerpts(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["doc"].field("text").cast(pa.binary()).to_pylist()
        row_indices = batch["runs"].value_parent_indices()
        starts, counts, buckets = batch["runs"].flatten().flatten()
        runs = zip(row_indices.to_pylist(), starts.to_pylist(), counts.to_pylist())
        excerpts = pa.array(
            [texts[row][start : start + n + depth - 1] for row, start, n in runs],
            pa.binary(),
        )
        keys = batch["key"].take(row_indices)
        yield pa.record_batch(
            {"bucket": buckets, "key": keys, "start": starts, "bytes": excerpts}
        )


def _find_duplicates_in_bucket(
    parser: PrefixFreeParser, excerpts: pa.Table
) -> pa.Table:
    excerpts = excerpts.sort_by([("key", "ascending"), ("start", "ascending")])
    data, offsets = text_bytes(excerpts["bytes"].combine_chunks())
    suffixes, equals_previous = parser.suffix_order(data, offsets)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = True
    is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(~equals_previous))] = (
        False
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.searchsorted(offsets, run_starts, "right") - 1
    starts = (
        excerpts["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
    )
    return pa.table(
        {
            "key": excerpts["key"].take(row_indices),
            "start": starts,
            "count": run_ends - run_starts,
        }
    )


def _find_duplicates_by_string(excerpts: DataFrame, depth: int) -> DataFrame:
    """Find duplicates by substring fingerprint, for hot triggers that do not fit in one bucket."""
    shift = col("shift")
    hash_cols = ["first_hash", "second_hash"]
    shifts = explode(sequence(lit(0), length("bytes") - depth))
    hashes = fingerprint(substr("bytes", shift + 1, lit(depth)))
    position = struct("key", (col("start") + shift).alias("start"))
    substrings = (
        excerpts.withColumn("shift", shifts)
        .select(*hashes, position)
        .toDF(*hash_cols, "place")
    )
    substrings = materialize(substrings)
    first_occurrences = substrings.groupBy(hash_cols).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicates = substrings.join(
        materialize(first_occurrences.where("n > 1")), hash_cols
    ).where("place > first")
    return duplicates.select("place.*", lit(1).cast("long").alias("count"))

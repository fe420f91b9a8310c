"""Exact substring deduplication: remove long repeated byte strings using suffix sorting.

The suffix array is built in independent buckets. Texts are split into segments so that suffixes
with a common prefix land in the same bucket (`kernels.minimizers`). Nearly all buckets hold a
single segment with no internal repeats and need no sorting, so only a small part of the text is
shuffled. Identical segments are sorted once, with an occurrence count. Within each bucket,
suffixes are ordered by deep-shallow sorting (`kernels.deep_shallow`), and those with tied ranks
are the repeats.

A skewed bucket with too many distinct segments, e.g. around a very common passage, is split again
into one bucket per distinct window.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.corpus import Columns, join_texts, prepare_document_texts, map_slices
from brandloom.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
)
from brandloom.llm.kernels.deep_shallow import compute_suffix_ranks
from brandloom.llm.kernels.minimizers import split_into_segments
from brandloom.llm.spans import remove_spans
from brandloom.operators.joins import look_up_with_counts
from brandloom.sources.scratch import materialize, staged, staging

MIN_BYTES = 400
MAX_BUCKET_SEGMENTS = 1024

_SORT_SLICE_BYTES = 1 << 18

StageFn = Callable[[DataFrame], DataFrame]


def _build_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return each segment's position, bucket, digest, and whether it may repeat a window."""

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        contents = batch["text"].to_pylist()
        segments = split_into_segments(contents, window, anchor)
        digests, periodic = [], []
        for text_idx, start, n_windows in zip(
            *(column.tolist() for column in segments[:3])
        ):
            segment = contents[text_idx][start : start + n_windows + window - 1]
            digests.append(xxhash.xxh3_128_digest(segment))
            # If two windows are equal, the overlap of all windows occurs again later on.
            periodic.append(
                segment.find(segment[n_windows - 1 : window][:anchor], n_windows) >= 0
            )
        return {
            "doc_id": batch["doc_id"].take(segments.text),
            "start": segments.start,
            "length": segments.windows + window - 1,
            "bucket": segments.bucket.view(np.int64),
            "digest": digests,
            "periodic": periodic,
        }

    schema = "doc_id long, start int, length int, bucket long, digest binary, periodic boolean"
    return map_slices(texts, segment_batch, schema)


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor: int, stage: StageFn
) -> DataFrame:
    """Return the segments in buckets that may contain a repeated window."""
    with staged(_build_segments(texts, window, anchor)) as segments:
        count = F.sum(1 + F.col("periodic").cast("int")).alias("count")
        buckets = stage(segments.groupBy("bucket").agg(count).filter("count > 1"))
        candidates = look_up_with_counts(
            segments.drop("periodic"), buckets, "bucket", "doc_id"
        )
        return stage(candidates.drop("count"))


def _find_repeats_in_buckets(segments: DataFrame, window: int) -> DataFrame:
    """Return spans (piece, start, end) of repeated windows in segments with `text` and `count`."""

    def find_repeats(batch: pa.RecordBatch) -> Columns:
        contents = batch["text"].to_pylist()
        offsets = lengths_to_offsets([len(content) for content in contents])
        n_windows = np.diff(offsets) - window + 1
        starts = concat_ranges(offsets[:-1], n_windows)
        segment_idx = lengths_to_row_indices(n_windows)
        _, bucket_sizes = runs(batch["bucket"].to_numpy()[segment_idx])
        ranks = compute_suffix_ranks(b"".join(contents), starts, bucket_sizes, window)
        is_repeated = (
            np.bincount(ranks, batch["count"].to_numpy()[segment_idx])[ranks] > 1
        )
        run_starts, run_lengths = runs(segment_idx, is_repeated)
        run_starts, run_lengths = (
            run_starts[is_repeated[run_starts]],
            run_lengths[is_repeated[run_starts]],
        )
        span_starts = starts[run_starts] - offsets[segment_idx[run_starts]]
        span_ends = span_starts + run_lengths + window - 1
        return {
            "piece": batch["piece"].take(segment_idx[run_starts]),
            "start": span_starts,
            "end": span_ends,
        }

    partitioned = segments.select("bucket", "piece", "count", "text").repartition(
        "bucket"
    )
    ordered = partitioned.sortWithinPartitions("bucket")
    schema = "piece long, start int, end int"
    return map_slices(
        ordered, find_repeats, schema, _SORT_SLICE_BYTES, together="bucket"
    )


def _join_segment_text(
    segments: DataFrame, texts: DataFrame, stage: StageFn
) -> DataFrame:
    """Join each distinct segment to its bytes, read from its representative occurrence."""
    metadata = F.struct("start", "length", "bucket", "piece", "count")
    segments_by_doc = stage(
        segments.groupBy("doc_id").agg(F.collect_list(metadata).alias("pieces"))
    )
    joined = join_texts(segments_by_doc, texts).select("text", F.inline("pieces"))
    return joined.withColumn("text", F.expr("substring(text, start + 1, length)"))


def _find_repeats_in_segments(
    segments: DataFrame,
    texts: DataFrame,
    window: int,
    max_segments: int | None,
    stage: StageFn,
) -> DataFrame:
    """Return spans (piece, start, end) of all repeated windows in distinct segments."""
    if max_segments is not None:
        skewed_buckets = stage(
            segments.groupBy("bucket").count().filter(F.col("count") > max_segments)
        )
    if max_segments is None or skewed_buckets.isEmpty():
        return _find_repeats_in_buckets(
            _join_segment_text(segments, texts, stage), window
        )
    regular, skewed = (
        segments.join(skewed_buckets, "bucket", how)
        for how in ("left_anti", "left_semi")
    )
    skewed_texts = _join_segment_text(skewed, texts, stage).selectExpr(
        "piece AS doc_id", "text"
    )
    return (
        _find_repeats_in_buckets(_join_segment_text(regular, texts, stage), window)
        .union(
            _find_repeated_spans(
                stage(skewed_texts.repartition("doc_id")), window, window, None
            )
        )
        .union(skewed.filter("count > 1").selectExpr("piece", "0", "length"))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor: int, max_segments: int | None
):
    """Return possibly overlapping spans (doc_id, start, end) that cover all repeated windows."""
    with staging() as stage:
        candidates = _find_candidate_segments(texts, window, anchor, stage)
        aggs = F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias(
            "count"
        )
        distinct = candidates.groupBy("digest", "bucket", "length").agg(*aggs)
        numbered = distinct.select(
            "*", "first.*", F.monotonically_increasing_id().alias("piece")
        )
        segments = stage(numbered.drop("first"))
        spans = _find_repeats_in_segments(segments, texts, window, max_segments, stage)

        # All windows in a segment overlap, so its repeated windows merge into a single span.
        merged = spans.groupBy("piece").agg(
            F.min("start").alias("low"), F.max("end").alias("high")
        )
        spans_by_digest = stage(
            segments.join(merged, "piece").select("digest", "count", "low", "high")
        )
        occurrences = look_up_with_counts(
            candidates, spans_by_digest, "digest", "doc_id"
        )
        return materialize(
            occurrences.selectExpr(
                "doc_id", "start + low AS start", "start + high AS end"
            )
        )


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Substrings never cross document boundaries, but occurrences
    may be in the same document and may overlap. All occurrences are removed, including the first,
    and all are detected on the original input. Texts shorter than `min_bytes`, including null and
    empty ones, are left intact even if they are duplicated.

    Returns one row per document: doc_id, text (remaining bytes, which may split a character),
    length (original byte count), n_removed, and removed (start and end of each merged span).
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = prepare_document_texts(docs)
    spans = _find_repeated_spans(
        texts, min_bytes, max(min_bytes // 4, 1), max_bucket_segments
    )
    return remove_spans(texts, spans, characters=False)

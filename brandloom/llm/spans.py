"""Remove spans of text from documents."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.corpus import Columns, rows_to_columns, map_slices


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(texts: DataFrame, spans: DataFrame, characters: bool) -> DataFrame:
    """Remove `spans` (doc_id, start, end) from `texts`.

    Offsets are in characters if `characters` is true, otherwise in bytes.

    Returns one row per document: doc_id, text (remaining string or bytes), length (original
    length), n_removed, and removed (merged spans, as offsets into the original text).
    """

    def remove_from_batch(batch: pa.RecordBatch) -> Columns:
        results = []
        for row in batch.to_pylist():
            text = row["text"].decode(errors="replace") if characters else row["text"]
            removed = merge_spans(map(tuple, row["spans"] or []))
            offsets = [0, *(offset for span in removed for offset in span), len(text)]
            cleaned = text[:0].join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            results.append(
                (row["doc_id"], cleaned, len(text), len(text) - len(cleaned), removed)
            )
        return rows_to_columns(
            ("doc_id", "text", "length", "n_removed", "removed"), results
        )

    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    schema = (
        f"doc_id long, text {'string' if characters else 'binary'}, length long, n_removed long,"
        " removed array<struct<start: long, end: long>>"
    )
    return map_slices(
        texts.join(spans_by_doc, "doc_id", "left"), remove_from_batch, schema
    )

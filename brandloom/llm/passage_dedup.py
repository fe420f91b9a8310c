"""Deduplicate passages by hashing lines or paragraphs.

Each unit of text is normalised and hashed, and the digests are grouped across the corpus. The
first occurrence of each is kept, and later ones are removed at their original offsets.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.corpus import (
    Columns,
    rows_to_columns,
    map_slices,
    prepare_corpus,
    encode_utf8,
)
from brandloom.llm.spans import remove_spans
from brandloom.operators.joins import look_up_with_counts
from brandloom.sources.scratch import materialize, staged, staging

MIN_CHARS = 40

_UNIT_SEPARATORS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}
_SENTENCE_END = re.compile(r"[.!?]\s+|[。！？]")
_CLAUSE_END = re.compile(r"[,;:]\s+|[，；：]")
# Sentences longer than this multiple of `min_chars` are split into clauses.
_LONG_SENTENCE_FACTOR = 4


def _iter_unit_spans(text: str, unit: str) -> Iterator[tuple[int, int, int]]:
    """Yield the (start, content end, separator end) offsets of each unit."""
    start = 0
    for separator in _UNIT_SEPARATORS[unit].finditer(text):
        yield start, separator.start(), separator.end()
        start = separator.end()
    yield start, len(text), len(text)


def _iter_boundaries(text: str, start: int, end: int, min_chars: int) -> Iterator[int]:
    """Yield the offsets of a unit's start, its sentence ends, and clause ends in long sentences."""
    yield start
    sentence_ends = [match.end() for match in _SENTENCE_END.finditer(text, start, end)]
    for sent_start, sent_end in pairwise([start, *sentence_ends, end]):
        if sent_end - sent_start > _LONG_SENTENCE_FACTOR * min_chars:
            yield from (
                match.end()
                for match in _CLAUSE_END.finditer(text, sent_start, sent_end)
            )
        yield sent_end


def _iter_passage_spans(
    text: str, start: int, end: int, min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield a span from each boundary in a unit to the first boundary more than `min_chars` later.

    Spans overlap, so that short sentences are covered too.
    """
    boundaries = list(_iter_boundaries(text, start, end, min_chars))
    for boundary in boundaries[: bisect_left(boundaries, end - min_chars)]:
        span = boundary, boundaries[bisect_right(boundaries, boundary + min_chars)]
        if span != (start, end):
            yield span


def _hash_passages(
    text: str, unit: str, min_chars: int, within_units: bool
) -> Iterator[tuple[int, int, bytes]]:
    for unit_start, content_end, unit_end in _iter_unit_spans(text, unit):
        spans = (
            _iter_passage_spans(text, unit_start, content_end, min_chars)
            if within_units
            else ()
        )
        for start, end in [(unit_start, unit_end), *spans]:
            key = " ".join(
                unicodedata.normalize("NFKC", text[start:end]).casefold().split()
            )
            if len(key) >= min_chars:
                yield start, end, xxhash.xxh3_128_digest(key.encode())


def _find_duplicate_spans(units: DataFrame) -> DataFrame:
    """Return doc_id, start and end for all but the first unit of each (`digest`, `check`) group.

    Most units are unique. Counting by digest alone first filters those out before ranking.
    """
    sort_key = F.struct("rank", "doc_id", "start")
    with staging() as stage:
        with staged(units) as staged_units:
            duplicate_digests = stage(
                staged_units.groupBy("digest").count().filter("count > 1")
            )
            candidates = stage(
                look_up_with_counts(
                    staged_units, duplicate_digests, "digest", "doc_id"
                ).drop("count")
            )
        aggs = F.min(sort_key).alias("first"), F.count("*").alias("count")
        groups = stage(
            candidates.groupBy("digest", F.col("check").alias("first_check")).agg(*aggs)
        )
        matches = look_up_with_counts(candidates, groups, "digest", "doc_id").filter(
            "check = first_check"
        )
        return materialize(
            matches.filter(sort_key > F.col("first")).select("doc_id", "start", "end")
        )


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = MIN_CHARS,
    within_units: bool = True,
    rank_by: str | None = None,
) -> DataFrame:
    """Remove each `unit` ("line" or "paragraph") that duplicates an earlier one, and its separator.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing. Those
    shorter than `min_chars` after normalisation, including empty ones, are always kept. With
    `within_units`, sentences inside a unit are hashed as well, which also detects passages
    embedded in the middle of a line.

    Occurrences are ordered by the numeric column `rank_by` (nulls last), then doc_id, then offset,
    all ascending. Duplicates within a single document also count.

    Returns one row per document: doc_id, text (remaining text), length (original character count),
    n_removed, and removed (start and end of each removed span, as original character offsets).
    """
    if unit not in _UNIT_SEPARATORS or min_chars < 1:
        raise ValueError(
            f"expected a unit of {list(_UNIT_SEPARATORS)} and min_chars >= 1"
        )

    def hash_units(batch: pa.RecordBatch) -> Columns:
        records = [
            (row["rank"], row["doc_id"], *passage)
            for row in batch.to_pylist()
            for passage in _hash_passages(
                row["text"].decode(errors="replace"), unit, min_chars, within_units
            )
        ]
        columns = rows_to_columns(("rank", "doc_id", "start", "end", "digest"), records)
        digests = np.frombuffer(b"".join(columns["digest"]), np.int64)
        return {
            **columns,
            "digest": digests[::2].copy(),
            "check": digests[1::2].astype(np.int32),
        }

    rank = (
        F.coalesce(F.col(rank_by).cast("double"), F.lit(float("inf")))
        if rank_by
        else F.lit(0.0)
    )
    ranked = prepare_corpus(docs.select("doc_id", "text", rank.alias("rank")))
    texts = ranked.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text"), "rank"
    )
    schema = "rank double, doc_id long, start int, end int, digest long, check int"
    duplicate_spans = _find_duplicate_spans(map_slices(texts, hash_units, schema))
    return remove_spans(texts.drop("rank"), duplicate_spans, characters=True)

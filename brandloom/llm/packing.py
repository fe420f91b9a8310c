"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Chunks longer than a third of the capacity are paired by greedy matching, at most two per sequence.
Smaller chunks then fill the remaining space by best fit. A single plan covers the whole corpus (see
`packing_plan`), so no space is wasted at partition boundaries.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.llm.corpus import (
    ddl_to_arrow_schema,
    prepare_document_texts,
    release_free_memory,
    iter_text_slices,
)
from brandloom.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from brandloom.llm.kernels.token_ids import TokenEncoder
from brandloom.llm.packing_plan import PackingRun, plan_runs
from brandloom.operators.ordering import number_rows
from brandloom.sources.scratch import staged

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Larger slices contain more repeated words, which are tokenized only once per slice.
_SLICE_BYTES = 32 << 20


def _cut(
    doc_ids: np.ndarray, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> dict:
    chunk_counts = -(-doc_lengths // capacity)
    chunk_idx = concat_ranges(0, chunk_counts)
    ends = (
        np.repeat(doc_lengths - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_idx * capacity
    )
    lengths = np.minimum(ends, capacity)
    return {
        "doc_id": np.repeat(doc_ids, chunk_counts),
        "piece": chunk_idx,
        "start": ends - lengths,
        "length": lengths,
        "ids": to_binary_array(
            token_ids.astype("<u4"), 4 * lengths_to_offsets(lengths)
        ),
    }


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of up to `capacity` tokens.

    Only a document's first chunk can be partial. Null or empty text produces just `end_id`, and
    invalid UTF-8 is replaced with U+FFFD. `tokenizer_file` is read only on the driver.

    Returns doc_id, piece (0-based chunk index), start (token offset in the document), length, and
    ids (token ids as little-endian uint32).
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    schema = ddl_to_arrow_schema(_CHUNK_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            encoder = encoder or TokenEncoder(tokenizer_json.value)
            doc_ids = batch["doc_id"].to_numpy()
            for token_ids, counts in encoder.encode(batch["text"]):
                current_doc_ids, doc_ids = np.split(doc_ids, [len(counts)])
                ids_with_eos = np.insert(token_ids, np.cumsum(counts), end_id)
                yield pa.RecordBatch.from_pydict(
                    _cut(current_doc_ids, ids_with_eos, counts + 1, capacity), schema
                )
            del batch
        del encoder
        release_free_memory()

    valid_utf8 = F.make_valid_utf8(F.col("text").cast("string")).cast("binary")
    return (
        prepare_document_texts(docs)
        .withColumn("text", valid_utf8)
        .mapInArrow(tokenize, _CHUNK_SCHEMA)
    )


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (doc_id, piece, length) a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are ordered by
    doc_id and piece, and duplicate rows are each placed. Existing `sequence_id` and `offset`
    columns are replaced; all others are preserved. Raises ValueError if a length is null or
    outside [1, `capacity`].
    """
    chunks = chunks.drop("sequence_id", "offset")
    with staged(
        chunks.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    ) as rows:
        runs = plan_runs(dict(rows.groupBy("length").count().collect()), capacity)
        numbered = number_rows(rows, ["length", "doc_id", "piece"], "number")
    table = pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(PackingRun._fields)).T),
        PackingRun._fields,
    )
    plan = F.broadcast(chunks.sparkSession.createDataFrame(table))
    joined = numbered.join(plan, "length").withColumn(
        "place", F.expr("number - first_piece")
    )
    return joined.filter("place >= 0 AND place < pieces").selectExpr(
        "row.*",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its token ids, plus chunk doc_ids and offsets for masking."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )

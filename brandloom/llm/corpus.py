"""Shared input handling for operators: deduplicate by id and process in size-bounded slices."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brandloom.operators.joins import estimated_bytes

SLICE_BYTES = 1 << 20
# Maximum number of ids to broadcast to the executors.
MAX_BROADCAST_IDS = 2_000_000
# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
_ROW_BYTES = 64
# Below this input size per core, a scan leaves cores idle.
_SMALL_SPLIT_BYTES = 4 << 20
# Spark's default Arrow batches are so large that their buffers dominate a task's memory use.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Columns = Mapping[str, Sequence]


def deduplicate_by_id(df: DataFrame, id_column: str, content: str) -> DataFrame:
    """Drop null ids and keep the row with the greatest `content` value for each id.

    Full rows are shuffled only if a check of the id column finds duplicates.
    """
    df = df.where(F.col(id_column).isNotNull())
    duplicate_ids_df = df.groupBy(id_column).count().where("count > 1")
    if duplicate_ids_df.count() == 0:
        return df
    row_struct = F.struct("*")
    packed_df = df.select(
        id_column, F.struct(content, F.to_json(row_struct)), row_struct
    )
    deduped_df = (
        packed_df.toDF("id", "order", "row").groupBy("id").agg(F.max_by("row", "order"))
    )
    return deduped_df.toDF("id", "row").select("row.*")


def prepare_corpus(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Apply `deduplicate_by_id`, and repartition if the table is too small to scan on all cores.

    Also sets the session's Arrow batch size limit, unless one is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < num_cores * _SMALL_SPLIT_BYTES
    df = deduplicate_by_id(df, id_column, content)
    return df.repartition(num_cores, id_column) if is_small else df


def encode_utf8(column: str):
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def prepare_document_texts(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` as a unique long and `text` as non-null bytes."""
    corpus_df = prepare_corpus(docs_df.select("doc_id", "text"))
    return corpus_df.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )


def join_texts(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join a materialized DataFrame to the document texts on `doc_id`.

    If `df` is small, a broadcast semi join drops unmatched documents before the texts are shuffled.
    """
    if df.count() <= MAX_BROADCAST_IDS:
        texts_df = texts_df.join(
            F.broadcast(df.select("doc_id")), "doc_id", "left_semi"
        )
    return texts_df.hint("merge").join(df, "doc_id")


def exclude_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti join the documents against the materialized `ids`, broadcasting `ids` if it is small."""
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return docs_df.join(
        F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_anti"
    )


def release_free_memory() -> None:
    """Return free memory to the OS, so that reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    together: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices that end as soon as their `text` column reaches `max_bytes`.

    Slice boundaries are independent of the input batch boundaries. Adjacent rows with the same
    value in the column named by `together` stay in one slice.
    """
    release_free_memory()
    pending, pending_bytes, last_group = [], 0, None
    for batch in batches:
        start = 0
        groups = batch[together].to_pylist() if together else [None] * len(batch)
        for row_idx, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if pending_bytes >= max_bytes and not (
                together and groups[row_idx] == last_group
            ):
                pending.append(batch[start:row_idx])
                yield _drain_batches(pending)
                pending_bytes, start = 0, row_idx
            pending_bytes = pending_bytes + length + _ROW_BYTES
            last_group = groups[row_idx]
        pending.append(batch[start:])
    if pending_bytes:
        yield _drain_batches(pending)
    release_free_memory()


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def map_slices(
    texts_df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    columns: str,
    max_bytes: int = SLICE_BYTES,
    together: str | None = None,
) -> DataFrame:
    """Apply `func` to each slice from `iter_text_slices`.

    `func` must return a mapping of column names to values that matches the DDL schema `columns`.
    """
    schema = ddl_to_arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, max_bytes, together):
            yield pa.RecordBatch.from_pydict(func(batch), schema)

    return texts_df.mapInArrow(process_partition, columns)


def rows_to_columns(names: Sequence[str], rows: Sequence[Sequence]) -> Columns:
    return {name: [row[col_idx] for row in rows] for col_idx, name in enumerate(names)}

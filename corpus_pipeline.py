"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables.
All but the last return the retained documents with the columns of `documents`; extra columns are
dropped. As throughout `brandloom.llm`, rows with a null doc_id are dropped, rows are deduplicated
by doc_id, and empty input produces empty output. Nulls in other columns pass through.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.llm.corpus import deduplicate_by_id, exclude_ids
from brandloom.llm.decontamination import find_benchmark_items
from brandloom.llm.importance import select_by_labels
from brandloom.llm.jaccard_join import cluster_near_duplicates
from brandloom.llm.line_dedup import drop_repeated_lines
from brandloom.llm.queries import packed_pieces, read_table
from brandloom.sources.scratch import materialize, staged

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(
        _select_document_columns(docs), "doc_id", "text"
    )
    return exclude_ids(deduplicated_df, materialize(rejected_df.select("doc_id")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and empty documents by importance resampling towards those labelled good."""
    selection_df = select_by_labels(docs, read_table(spark, sf_dir, "labels"))
    return _drop_rejected(docs, selection_df.filter("NOT keep"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur in at least ten documents, and any documents left blank as a result."""
    cleaned_df = drop_repeated_lines(_select_document_columns(docs))
    retained_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    return _select_document_columns(
        retained_df.withColumn("n_chars", F.length("text").cast("long"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return _drop_rejected(
        docs, cluster_near_duplicates(docs).filter("doc_id != class_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contamination_df = find_benchmark_items(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _drop_rejected(docs, contamination_df.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 1024-token sequence."""
    return packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each staged result until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in STAGES[:-1]:
            with stack.pop_all():
                docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))

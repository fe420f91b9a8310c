"""Corpus operators with production settings, each exposed as a function of (spark, data_dir)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandloom.llm.decontamination import find_benchmark_items
from brandloom.llm.importance import select_by_labels
from brandloom.llm.jaccard_join import cluster_near_duplicates
from brandloom.llm.language_model import LanguageModel
from brandloom.llm.line_dedup import drop_repeated_lines
from brandloom.llm.neighbours import GraphIndex
from brandloom.llm.packing import pack_sequences, tokenize_and_chunk
from brandloom.llm.passage_dedup import remove_repeated_passages
from brandloom.llm.suffix_dedup import remove_repeated_strings
from brandloom.llm.web_archive import WebArchive
from brandloom.sources.scratch import create_temp_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document counts and a text checksum."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, min_documents=10, min_chars=1).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


KEPT_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 7 = 2")
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read their records back."""
    archive = WebArchive(spark, create_temp_folder(spark).path)
    archive.write(read_table(spark, data_dir, "pages"), min_revisit_bytes=0)
    records = archive.read(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


PAGE_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
hashed AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS hex,
           nullif(max(page_id) OVER (PARTITION BY html), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, refers_to,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type
FROM hashed
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of their words."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs, items).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "array_min(matches.distance) AS min_distance",
        "matches.item_id AS item_ids",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and sentences; return each document's remaining text and removed spans."""
    result = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return result.selectExpr(
        "doc_id",
        "length AS n_chars",
        "n_removed",
        "size(removed) AS n_spans",
        "removed",
        "text",
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum replacing its token ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_file, END_ID, SEQUENCE_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, at 0.8 similarity on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings; return per-document counts and a text checksum."""
    result = remove_repeated_strings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return result.selectExpr(
        "doc_id",
        "length AS n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_by_labels(docs, labels)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)

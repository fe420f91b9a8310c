"""Tests for the operators and pipeline with production settings, on sample and empty tables."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from brandloom.llm import queries
from brandloom.sources.scratch import materialize
from tests.helpers import to_multiset, create_df, run_queries
from tests.llm.corpora import (
    EDGE_CASE_SCHEMA,
    index_by_id,
    replace_words,
    make_edge_case_rows,
)

TABLES = ("documents", "pages", "embeddings", "labels", "benchmark")


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries.KEPT_LINES_SQL),
        (queries.archive_round_trip, queries.PAGE_RECORDS_SQL),
    ],
    ids=["lines", "archive"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    result = query(spark, sample_dir)
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert to_multiset(result) == to_multiset(
            conn.sql(statement).select(*result.columns).fetchall()
        )


def test_language_model_outperforms_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.median(gains) > 0.05


def test_selection_keeps_high_quality_documents_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rows = index_by_id(queries.select_by_labels(docs, labels.filter("doc_id % 4 != 0")))
    held_out = labels.filter("doc_id % 4 = 0").collect()

    def selection_rate(quality: int, toxic: int) -> float:
        return np.mean(
            [
                rows[label.doc_id].keep
                for label in held_out
                if label[1:] == (quality, toxic)
            ]
        )

    assert (
        selection_rate(1, 0) > 0.97
        and selection_rate(0, 0) == 0
        and selection_rate(1, 1) < 0.4
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, tokenizer_file
):
    texts = {row["doc_id"]: row["text"] for row in read(sample_dir, "documents")}
    labels = read(sample_dir, "labels")
    high_quality_texts = [
        texts[row["doc_id"]]
        for row in labels
        if (row["quality"], row["toxic"]) == (1, 0)
    ]
    # Build new synthetic documents from the shuffled words of high-quality ones.
    word_pool = np.random.default_rng(0).permutation(
        " ".join(high_quality_texts[:80]).split()
    )
    clean, duplicate, footer, leak_prefix = (
        " ".join(word_pool[300 * n :][:300]) for n in range(4)
    )
    injected_texts = {
        5000: clean,
        5001: duplicate,
        5002: duplicate,
        5003: replace_words(duplicate, [100], 0),
    }
    injected_texts[5004] = (
        f"{leak_prefix} {read(sample_dir, 'benchmark')[2]['text']}".replace("\n", " ")
    )
    bodies = {5010 + n: " ".join(word_pool[2000 + 99 * n :][:99]) for n in range(10)}
    injected_texts |= {doc_id: f"{body}\n{footer}" for doc_id, body in bodies.items()}
    edge_case_docs = create_df(
        spark,
        EDGE_CASE_SCHEMA,
        [row for row in make_edge_case_rows() if row[0] in (None, -5)],
    )
    docs = queries.read_table(spark, sample_dir, "documents").unionByName(
        edge_case_docs, True
    )
    extra_docs = create_df(
        spark,
        "doc_id long, text string",
        [*injected_texts.items(), (5000, clean), (5005, None)],
    )
    docs = docs.unionByName(extra_docs, True)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir))
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append(index_by_id(docs))

    low_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 0}
    assert injected_texts.keys() <= stage_outputs[0].keys() and not stage_outputs[
        0
    ].keys() & {None, -5, 5005, *low_quality_ids}
    for doc_id, body in bodies.items():
        assert (stage_outputs[1][doc_id].text, stage_outputs[1][doc_id].n_chars) == (
            body,
            len(body),
        )
    assert injected_texts.keys() - stage_outputs[2].keys() == {5002, 5003}
    assert injected_texts.keys() - stage_outputs[3].keys() == {5002, 5003, 5004}
    chunks = corpus_pipeline.pack_sequences(spark, docs, sample_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == stage_outputs[3].keys()
    ids = [
        *Tokenizer.from_file(tokenizer_file).encode(bodies[5010]).ids,
        queries.END_ID,
    ]
    checksums = [chunk.ids_crc32 for chunk in chunks if chunk.doc_id == 5010]
    assert checksums == [zlib.crc32(np.array(ids, "<u4"))]


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    # The pipeline runs the other five operators.
    results = run_queries(
        spark,
        str(tmp_path),
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.archive_round_trip,
        queries.passage_dedup,
        queries.suffix_dedup,
        queries.nearest_neighbours,
    )
    assert not any(results.values())

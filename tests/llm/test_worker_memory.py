"""Tests that corpus stages limit the number and memory usage of Python workers per executor."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from brandloom.llm.kernels import token_ids
from corpus_pipeline import drop_common_lines
from tests.helpers import to_multiset, create_df


@pytest.mark.parametrize("limit", ["-1", "10m"], ids=["at shards", "in place"])
def test_dropping_lines_and_blank_documents_uses_one_worker_per_task(
    spark, session_settings, capsys, limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    rows = [*((n, f"menu\nown {n}") for n in range(9)), (9, "Menu\n "), (10, None)]
    result = drop_common_lines(
        spark, create_df(spark, "doc_id long, text string", rows), ""
    )
    result.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert to_multiset(result) == to_multiset(
        [*((n, f"own {n}", 5) for n in range(9)), (10, None, None)]
    )


def test_tokenization_does_not_copy_entire_slice(tokenizer_file):
    encoder = token_ids.TokenEncoder(Path(tokenizer_file).read_text("utf-8"))
    texts = pa.array([b"several ordinary words, repeated endlessly " * 100] * 4000)
    tracemalloc.start()
    try:
        num_encoded = sum(len(counts) for _, counts in encoder.encode(texts))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_encoded == len(texts)
    assert peak_bytes < 2 * texts.nbytes


@pytest.mark.parametrize("stretch", [1, 2, 7])
def test_token_ids_are_independent_of_chunk_boundaries(
    tokenizer_file, monkeypatch, stretch
):
    monkeypatch.setattr(token_ids, "_BYTES_AT_ONCE", stretch)
    texts = ["skipped", "it's  a b,c ", "", " \u00e9t\u00e9 \u2003x\n y!?", " ", "end"]
    encoder = token_ids.TokenEncoder(Path(tokenizer_file).read_text("utf-8"))
    [(ids, counts)] = encoder.encode(pa.array(texts, pa.binary())[1:])
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
    ]
    assert [
        tokens.tolist() for tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected

"""Tests that joining documents to an ID list gives the same result with or without a broadcast."""

import pytest

from brandloom.llm import corpus
from brandloom.sources.scratch import materialize
from tests.helpers import to_multiset, create_df
from tests.llm.corpora import index_by_id


@pytest.mark.parametrize("limit", [0, corpus.MAX_BROADCAST_IDS], ids=["many", "few"])
def test_joins_and_excludes_documents_by_id(
    spark, odd_docs, session_settings, monkeypatch, limit
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", limit)
    texts_df = corpus.prepare_document_texts(odd_docs)
    docs_by_id = index_by_id(texts_df)
    ids_df = materialize(create_df(spark, "doc_id long", [(-5,), (7,), (999,)]))
    assert to_multiset(
        corpus.join_texts(ids_df, texts_df).select("doc_id")
    ) == to_multiset([(-5,), (7,)])
    assert index_by_id(corpus.join_texts(ids_df, texts_df))[7] == docs_by_id[7]
    assert index_by_id(
        corpus.exclude_ids(texts_df, ids_df)
    ).keys() == docs_by_id.keys() - {-5, 7}

"""Tests for the language model and the importance model."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from brandloom.llm import vector_sums
from brandloom.llm.importance import FeatureSettings, ImportanceModel, resample
from brandloom.llm.language_model import LanguageModel, TrainingSettings
from tests.helpers import create_df
from tests.llm.brute_force import ascii_words
from tests.llm.corpora import index_by_id, odd_texts

DOCS_SCHEMA = "doc_id long, text string"


def test_base_scores_use_exact_counts_of_common_and_rare_tokens(odd_docs):
    settings = TrainingSettings(hash_bits=8, min_share=0.001, rounds=1)
    model = LanguageModel.fit(odd_docs.filter("doc_id % 3 != 0"), settings)
    tokens_by_doc = {
        doc_id: [*ascii_words(text), None] for doc_id, text in odd_texts().items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id % 3
        for token in tokens
    )
    rows = index_by_id(model.score(odd_docs))
    smoothed_total = counts.total() + len(counts) + 1
    assert (
        model.train_tokens == counts.total()
        and 0 < len(model.common) < len(counts) / 10
    )
    assert rows.keys() == tokens_by_doc.keys()
    for doc_id, tokens in tokens_by_doc.items():
        num_known = sum(token in counts for token in tokens)
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert rows[doc_id][1:4] == (
            len(tokens),
            num_known,
            pytest.approx(base_score, rel=1e-10),
        )
        assert -math.inf < rows[doc_id].score < 0


def test_model_learns_word_order_and_skip_grams_regardless_of_batching(
    spark, session_settings
):
    texts = [
        (n, f"open{n % 5} filler{n} close{n % 5} then one two three")
        for n in range(9000)
    ]
    docs = create_df(spark, DOCS_SCHEMA, texts)
    settings = TrainingSettings(rounds=2, min_shards=2)
    model = LanguageModel.fit(docs, settings)
    eval_texts = [f"open1 unseen close{n} then one two three" for n in (1, 2)]
    eval_texts.append("open1 unseen close1 then two one three")
    rows = index_by_id(
        model.score(create_df(spark, DOCS_SCHEMA, enumerate(eval_texts)))
    )
    for likely, unlikely in (rows[0], rows[1]), (rows[0], rows[2]):
        assert likely.base_score == pytest.approx(unlikely.base_score)
        assert likely.score > unlikely.score + 0.5
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "77"})
    assert (
        LanguageModel.fit(docs.repartition(3), settings).weights == model.weights
    ).all()


@pytest.mark.parametrize(
    "learned_from", ["doc_id % 3 != 0", "false"], ids=["some", "none"]
)
def test_language_model_save_and_load_preserves_scores(
    spark, odd_docs, tmp_path, learned_from
):
    settings = TrainingSettings(hash_bits=14, min_share=0.001, rounds=1, min_shards=1)
    model = LanguageModel.fit(odd_docs.filter(learned_from), settings)
    model.save(str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert loaded.train_tokens == model.train_tokens
    expected = {
        doc_id: pytest.approx(row)
        for doc_id, row in index_by_id(model.score(odd_docs)).items()
    }
    assert index_by_id(loaded.score(odd_docs)) == expected
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(str(tmp_path))


def test_importance_model_save_and_load_preserves_weights(spark, odd_docs, tmp_path):
    target, avoid = (create_df(spark, "doc_id long", [(doc_id,)]) for doc_id in (7, 6))
    model = ImportanceModel.fit(
        odd_docs, target, avoid, FeatureSettings(10, 12, nominal_length=32)
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = ImportanceModel.load(spark, f"{tmp_path}/model")
    assert loaded.features == model.features
    assert index_by_id(loaded.weigh(odd_docs)) == index_by_id(model.weigh(odd_docs))


def test_sums_vectors_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(vector_sums, "FAN_IN", 2)
    monkeypatch.setattr(vector_sums, "PART_LENGTH", 4)

    def count_last_digits(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 10, minlength=10) for batch in batches
        )

    total = vector_sums.sum_over_partitions(
        spark.range(0, 70, 1, 5), count_last_digits, (2, 5), np.int64, 5
    )
    assert total.tolist() == [[7] * 5] * 2


def test_edge_case_documents_and_examples_have_defined_weights(spark, odd_docs):
    target = create_df(spark, "doc_id long", [(7,), (7,), (10,), (None,), (999,), (6,)])
    model = ImportanceModel.fit(odd_docs, target, avoid=target.filter("doc_id = 6"))
    rows = index_by_id(resample(model.weigh(odd_docs)))
    assert sorted(row["rank"] for row in rows.values()) == list(
        range(1, len(odd_texts()) + 1)
    )
    assert {doc_id for doc_id, row in rows.items() if row.log_weight == -math.inf} == {
        -5,
        0,
        1,
    }
    assert {doc_id for doc_id, row in rows.items() if not row.keep} == {-5, 0, 1, 6}


def test_samples_documents_in_proportion_to_weights(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 3 * (id % 2)) AS log_weight"
    )
    sampled = index_by_id(resample(weights, k=1500).filter("keep"))
    assert len(sampled) == 1500
    assert np.mean([doc_id % 2 for doc_id in sampled]) == pytest.approx(0.8, abs=0.03)

"""Tests for line, passage and substring deduplication."""

import hashlib

import pytest

from brandloom.llm.line_dedup import drop_repeated_lines
from brandloom.llm.passage_dedup import remove_repeated_passages
from brandloom.llm.suffix_dedup import remove_repeated_strings
from tests.helpers import create_df
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS, index_by_id, odd_texts, generate_text

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("settings", "indexed_from"), [({}, 1), (NO_BROADCAST, 1), ({}, 10)]
)
def test_drops_all_occurrences_of_lines_in_ten_documents(
    odd_docs, session_settings, settings, indexed_from
):
    session_settings(settings)
    result = drop_repeated_lines(odd_docs, indexed_from=indexed_from, lines_per_shard=4)
    # The notice appears in ten documents. "nine times" appears in only nine, and É isn't lowercased.
    expected = (
        odd_texts()
        | {0: None}
        | {40 + n: generate_text(30, n + 0.5) + "\n" for n in range(10)}
    )
    rows = index_by_id(result)
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected
    for doc_id, text in odd_texts().items():
        assert rows[doc_id].n_lines == text.count("\n") + 1
        assert rows[doc_id].n_dropped == (2 if 40 <= doc_id < 50 else 0)
    assert sorted(result.columns) == sorted(
        ["doc_id", "text", "n_dropped", *CONFLICTING_COLUMNS]
    )


def test_min_chars_counts_code_points_and_all_lines_can_be_dropped(spark):
    docs = create_df(
        spark, "doc_id int, text string", [(1, "éé\nabc"), (2, "éé"), (3, "ABC")]
    )
    rows = index_by_id(drop_repeated_lines(docs, min_documents=2, min_chars=3))
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        1: "éé",
        2: "éé",
        3: "",
    }


def test_keeps_only_first_occurrence_of_passage(odd_docs):
    rows = index_by_id(remove_repeated_passages(odd_docs))
    texts = odd_texts()
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        remaining = texts[doc_id]
        for start, end in reversed(row.removed):
            remaining = remaining[:start] + remaining[end:]
        assert (row.text, row["length"]) == (remaining, len(remaining) + row.n_removed)
    modified_ids = {doc_id for doc_id, row in rows.items() if row.n_removed}
    assert modified_ids == {11, 12, *range(21, 27), *range(30, 35)}
    assert rows[11].text == rows[12].text == ""
    # When a duplicate passage is inserted mid-sentence, only its first sentence is kept.
    for n in range(5):
        assert (
            rows[30 + n].text
            == f"{generate_text(80, n)} {generate_text(9, 'passage')} {generate_text(60, n + 100)}"
        )


def test_paragraphs_are_normalised_and_ranked(spark, session_settings):
    session_settings(NO_BROADCAST)
    rows = [
        (1, "ﬁrst  STRAßE\n\nown", None),
        (2, "x\n \nfirst\nstrasse\n\nFirst strasse", 7),
    ]
    docs = create_df(
        spark, "doc_id long, text string, age int", [*rows, (3, "first strasse", 7)]
    )
    result = remove_repeated_passages(
        docs, "paragraph", 5, within_units=False, rank_by="age"
    )
    removed = {doc_id: row.removed for doc_id, row in index_by_id(result).items()}
    assert removed == {1: [(0, 14)], 2: [(19, 32)], 3: [(0, 13)]}


@pytest.mark.parametrize(
    ("window", "crowd", "settings"), [(400, 1024, {}), (27, 2, NO_BROADCAST)]
)
def test_substring_dedup_matches_brute_force(
    odd_docs, session_settings, window, crowd, settings
):
    session_settings(settings)
    rows = index_by_id(remove_repeated_strings(odd_docs, window, crowd))
    expected = brute_force.remove_repeated_spans(odd_texts(), window)
    assert {doc_id: row.removed for doc_id, row in rows.items()} == {
        doc_id: removed for doc_id, (_, removed) in expected.items()
    }
    for doc_id, (expected_text, _) in expected.items():
        assert (
            hashlib.md5(rows[doc_id].text).digest()
            == hashlib.md5(expected_text).digest()
        )
        assert rows[doc_id].n_removed == len(odd_texts()[doc_id].encode()) - len(
            expected_text
        )
    assert rows[5].removed == [(0, 450)]

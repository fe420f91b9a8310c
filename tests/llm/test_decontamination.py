"""Tests for detecting benchmark contamination in documents."""

import pytest

from brandloom.llm.decontamination import find_benchmark_items
from tests.helpers import create_df
from tests.llm.corpora import index_by_id, replace_words, odd_texts, generate_text

BENCHMARK_ITEM = generate_text(20, "item")
UNSPACED_TEXT = "天地玄黄宇宙洪荒日月"


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_items_only_within_max_edit_distance(spark, odd_docs, block_bytes):
    injected_texts = {
        100: BENCHMARK_ITEM,
        101: "Before: " + BENCHMARK_ITEM.upper().replace(" ", ",\n“") + " after",
        102: f"{generate_text(50, 1)} {replace_words(BENCHMARK_ITEM, (0, 5, 10, 15), 'a')}",
        103: replace_words(BENCHMARK_ITEM, (1, 2, 3, 10, 11), "a"),
        104: " ".join(BENCHMARK_ITEM.split()[4:]),
        105: " ".join(BENCHMARK_ITEM.split()[:10]),
        106: " ".join(BENCHMARK_ITEM.split()[10:]),
        107: f"序{UNSPACED_TEXT.replace('洪', '红')}。{BENCHMARK_ITEM}",
    }
    docs = odd_docs.unionByName(
        create_df(spark, "doc_id long, text string", injected_texts.items()), True
    )
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, UNSPACED_TEXT),
        (3, generate_text(90, "passage")),
        (4, "nine times"),
    ]
    items += [(5, None), (None, odd_texts()[10])]
    benchmark = create_df(spark, "item_id long, text string", items)
    rows = index_by_id(find_benchmark_items(docs, benchmark, block_bytes=block_bytes))
    assert rows.keys() == (odd_texts() | injected_texts).keys()
    assert all(row.contaminated == bool(row.matches) for row in rows.values())
    assert {doc_id: row.matches for doc_id, row in rows.items() if row.matches} == {
        7: [(3, 90, 0, 40_090)],
        **dict.fromkeys(range(30, 35), [(3, 90, 0, 170)]),
        100: [(1, 20, 0, 20)],
        101: [(1, 20, 0, 21)],
        102: [(1, 20, 4, 70)],
        104: [(1, 20, 4, 16)],
        107: [(1, 20, 0, 31), (2, 10, 1, 11)],
    }

"""Tests for splitting labelled pairs, exporting them as text and parsing the exports."""

from collections import Counter

import pytest

from brandloom.operators.examples import SPLITS, assign_splits, parse_examples
from brandloom.plans import exchange, training
from brandloom.plans.features import load_layout
from brandloom.queries.training import LABELLED_LINES_SQL
from brandloom.sources import outputs
from brandloom.sources.text_files import read_lines, write_line_sets
from tests.helpers import to_multiset, parse_entries, create_df, run_sql

LABELS_SCHEMA = "pcid string, brand string, is_prefer int"


def labels(size: int) -> list[tuple]:
    """Generate skewed labels where one hot pair with conflicting labels has a third of the rows.

    The remaining rows have distinct or null customer IDs.
    """
    hot_rows = [("hot", "1", i % 2) for i in range(size // 3)]
    indices = range(size - len(hot_rows))
    return hot_rows + [
        (f"c{n}" if n % 9 else None, str(n % 7), int(n % 5 < 2)) for n in indices
    ]


@pytest.mark.parametrize("size", [0, 1, 4, 1003])
def test_splits_have_exact_sizes_and_preserve_labelled_rows(spark, size):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [*labels(size), ("c", "1", None), ("c", "1", -1)]
    )
    assigned = assign_splits(labels_df).collect()
    assert to_multiset(row[:3] for row in assigned) == to_multiset(labels(size))
    train_end = size * 6 // 10
    val_end = size * 8 // 10
    sizes = Counter(row.split for row in assigned)
    assert [sizes[split] for split in SPLITS] == [
        train_end,
        val_end - train_end,
        size - val_end,
    ]


def test_split_depends_on_seed_but_not_order_label_or_partitioning(spark):
    rows = labels(6000)
    assigned = assign_splits(create_df(spark, LABELS_SCHEMA, rows)).collect()
    reversed_df = create_df(spark, LABELS_SCHEMA, rows[::-1]).repartition(3)
    assert to_multiset(assign_splits(reversed_df, copies_per_task=300)) == to_multiset(
        assigned
    )
    assert to_multiset(assign_splits(reversed_df, seed=1).drop("lot")) != to_multiset(
        row[:4] for row in assigned
    )
    for is_hot, label in [(True, 0), (True, 1), (False, 0), (False, 1)]:
        splits = [
            r.split for r in assigned if (r.pcid == "hot", r.label) == (is_hot, label)
        ]
        assert splits.count("train") / len(splits) == pytest.approx(0.6, abs=0.05)


def test_failed_export_preserves_all_previous_splits(spark, warehouse, monkeypatch):
    def export(*lines: tuple[str, str | None]) -> None:
        rows = [("c", "1", 1, split, line, 0) for split, line in lines]
        table = warehouse[outputs.TRAINING_EXAMPLES]
        table.write(create_df(spark, table.spec.columns, rows))
        training.export_text_sets(warehouse)

    def write_and_fail(*args) -> None:
        write_line_sets(*args)
        raise OSError("made up for the test")

    export(("train", "1 0:1"), ("validate", None), ("test", "1 1:1"))
    monkeypatch.setattr(training, "write_line_sets", write_and_fail)
    with pytest.raises(OSError):
        export(("train", "1 1:1"), ("validate", "1 0:1"))
    split_dfs = [
        read_lines(spark, warehouse.root / training.TEXT_SETS / split)
        for split in SPLITS
    ]
    assert [df.collect() for df in split_dfs] == [[("1 0:1",)], [], [("1 1:1",)]]


def test_text_export_overwrites_previous_run_and_round_trips(
    spark, odd_inputs, odd_dir, warehouse
):
    training.prepare_examples(odd_inputs, warehouse, seed=1)
    training.export_text_sets(warehouse)
    examples = training.store_examples(odd_inputs, warehouse).collect()
    training.export_text_sets(warehouse)

    labelled_df = odd_inputs["brand_target"].filter("is_prefer IN (0, 1)")
    assert to_multiset(row[:3] for row in examples) == to_multiset(labelled_df)
    lines = [row for row in examples if row.line is not None]
    assert to_multiset((row.pcid, row.brand, row.line) for row in lines) == to_multiset(
        (row["userid"], row["brand"], f"{row['label']} {row['line']}")
        for row in run_sql(LABELLED_LINES_SQL, odd_dir)
    )
    for split in SPLITS:
        exported_df = read_lines(spark, warehouse.root / training.TEXT_SETS / split)
        assert to_multiset(exported_df) == to_multiset(
            (row.line,) for row in lines if row.split == split
        )

    train_dir = warehouse.root / training.TEXT_SETS / "train"
    imported_df = exchange.import_examples(
        warehouse, train_dir.path, load_layout(warehouse)
    )
    assert to_multiset(imported_df.drop("line")) == to_multiset(
        ("ok", row.label, *zip(*parse_entries(row.line[2:])))
        for row in lines
        if row.split == "train"
    )


def test_malformed_lines_get_error_status_and_null_values(spark):
    # The malformed lines are synthetic test data.
    valid = {
        "1 0:0.5 5:1": (1, [0, 5], [0.5, 1.0]),
        "0 2:-1e-3": (0, [2], [-0.001]),
        "1": (1, [], []),
    }
    bad_labels = ["", "null 0:1", "-1 0:1", "1.0 0:1", " 1 0:1", "2 x"]
    bad_entries = [
        *(
            "1 ",
            "1  0:1",
            "1 0",
            "1 0:",
            "1 :1",
            "1 0:1:2",
            "1 a:1",
            "1 0.5:1",
            "1 0:1\t",
        ),
        *("1 3:1 2:1", "1 2:1 2:1", "1 -1:1", "1 6:1", "1 99999999999:1"),
        *("1 0:NaN", "1 0:Infinity", "1 0:1e999", "1 0:1d"),
    ]
    df = create_df(
        spark, "line string", [(line,) for line in (*valid, *bad_labels, *bad_entries)]
    )
    assert to_multiset(parse_examples(df, width=6)) == to_multiset(
        [(line, "ok", *values) for line, values in valid.items()]
        + [(line, "bad_label", None, None, None) for line in bad_labels]
        + [(line, "bad_entry", None, None, None) for line in bad_entries]
    )


def test_parses_long_line_without_truncation(spark):
    line = "1 " + " ".join(f"{index}:0.5" for index in range(50_000))
    [parsed] = parse_examples(
        create_df(spark, "line string", [(line,)]), width=50_000
    ).collect()
    assert parsed.feature_indices == list(range(50_000))

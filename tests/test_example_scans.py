"""Test that labels and examples are not rescanned for results an earlier pass computed."""

import pytest

from brandloom.operators.examples import assign_splits
from brandloom.plans import training
from brandloom.plans.daily_batch import run_daily_batch
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs


def test_split_plan_scans_labels_once_without_shuffle(odd_inputs, capsys):
    assign_splits(odd_inputs["brand_target"]).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("copies:bigint") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_example_counts_are_exact_with_or_without_report(
    spark, warehouse, request, tables
):
    inputs = Inputs.from_folder(spark, request.getfixturevalue(tables))
    examples = training.prepare_examples(inputs, warehouse).collect()
    splits = [row.split for row in examples if row.line is not None]
    counts = {
        "examples": len(examples),
        "lines": len(splits),
        "train_lines": splits.count("train"),
    }
    table = warehouse[outputs.TRAINING_EXAMPLES]
    assert table.read_report() == training.example_counts(warehouse) == counts

    table.write(table.read().filter("line IS NOT NULL"))
    assert not table.has_report()
    assert training.example_counts(warehouse) == counts | {"examples": len(splits)}


def test_batch_does_not_rescan_examples_for_row_counts(
    spark, odd_inputs, warehouse, monkeypatch
):
    df_class, counted_files = type(spark.range(0)), []
    original_count = df_class.count

    def count_spy(df) -> int:
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(df_class, "count", count_spy)
    run_daily_batch(odd_inputs, warehouse, "2024-03-14")
    assert counted_files
    assert not any(outputs.TRAINING_EXAMPLES.name in path for path in counted_files)

import random

import pytest

from brandloom.operators.metrics import auc, label_counts
from brandloom.operators.ordering import number_dimension, number_rows
from tests.helpers import brute_force_auc, create_df


def test_number_rows_follows_sort_order_with_skewed_keys(spark):
    values = [*range(200), *[77] * 100]
    random.Random(1).shuffle(values)
    df = create_df(spark, "value long", [(value,) for value in values]).repartition(5)
    numbered_df = number_rows(df, ["value"], "place").select("place", "value")
    assert sorted(numbered_df.collect()) == list(enumerate(sorted(values)))


def test_number_rows_handles_empty_input(spark):
    assert (
        number_rows(create_df(spark, "value long", []), ["value"], "place").collect()
        == []
    )


@pytest.mark.parametrize("max_local_rows", [3, 4], ids=["many_rows", "few_rows"])
def test_local_and_distributed_dimension_numbering_match(spark, max_local_rows):
    codes = create_df(spark, "code string", [("9",), ("10",), ("",), ("07",)])
    numbered_df, count = number_dimension(codes, ["code"], "place", max_local_rows)
    assert (dict(numbered_df.collect()), count) == (
        {"": 0, "07": 1, "10": 2, "9": 3},
        4,
    )


@pytest.mark.parametrize("small_groups", [False, True])
def test_auc_matches_brute_force(spark, small_groups, session_settings):
    rng = random.Random(2)
    groups = {
        "distinct": [(rng.random(), rng.randint(0, 1)) for _ in range(300)],
        "tied": [(float(rng.randint(-2, 2)), rng.randint(0, 1)) for _ in range(300)],
        "all_tied": [(1.0, 0), (1.0, 1)],
        "one_class": [(0.3, 1), (0.4, 1)],
    }
    predictions = [(name, *row) for name, rows in groups.items() for row in rows]
    predictions = create_df(spark, "name string, score double, label int", predictions)
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    auc_df = auc(label_counts(predictions, "name", "score"), ["name"], small_groups)
    expected = {name: brute_force_auc(rows) for name, rows in groups.items()}
    assert dict(auc_df.select("name", "auc").collect()) == pytest.approx(expected)

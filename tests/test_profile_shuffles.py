"""Labels, profiles and attribute-enriched examples are built without unnecessary shuffles."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brandloom.models.preference import PreferenceModel
from brandloom.models.preference_training import TrainingSettings, train_epochs
from brandloom.operators import profiles
from tests.helpers import to_multiset


@pytest.mark.parametrize(
    ("operator", "names"),
    [
        (profiles.preference_labels, ["daily_cust_brand"]),
        (profiles.customer_profiles, ["daily_sect_view_cnt", "shop_events"]),
    ],
)
def test_large_history_aggregation_reuses_customer_partitioning(
    odd_inputs, session_settings, capsys, operator, names
):
    tables = odd_inputs.require(*names)
    expected = to_multiset(operator(*tables))
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = operator(*tables)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out.split("partial_sum(")[0]
    assert to_multiset(result_df) == expected


def test_appending_features_after_sharding_gives_same_model(spark):
    examples_df = spark.range(200).selectExpr(
        "xxhash64(id) lot",
        "int(id % 2) label",
        "'train' split",
        "id % 2 || ' 0:1.0' line",
        "id",
    )

    def append_feature(df):
        return df.withColumn("line", F.expr("concat(line, ' 4:', id / 200)"))

    initial_model = PreferenceModel.untrained([5], 2, 0, 1)
    settings = TrainingSettings(epochs=1)
    [expected_model] = train_epochs(
        append_feature(examples_df), initial_model, settings
    )
    [actual_model] = train_epochs(examples_df, initial_model, settings, append_feature)
    assert np.array_equal(expected_model.parameters, actual_model.parameters)

"""Queries that build training sets and train, evaluate and export the preference model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from brandloom.functions.days import parse_date
from brandloom.operators.evaluation import baseline_auc
from brandloom.operators.metrics import auc, calibration
from brandloom.plans import training
from brandloom.plans.features import (
    FEATURE_INPUTS,
    backfill_feature_history,
    current_features,
    current_layout,
    publish_layout,
)
from brandloom.plans.training import TRAINING_INPUTS
from brandloom.queries.dates import HISTORY_END
from brandloom.queries.features import (
    FEATURE_LAYOUT_SQL,
    FEATURE_VERSIONS_SQL,
    pair_features_sql,
)
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Warehouse


def _build_warehouse_with_examples(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.temporary(inputs.spark)
    training.prepare_examples(inputs, warehouse)
    return warehouse


def build_trained_warehouse(inputs: Inputs) -> Warehouse:
    """Build a temporary warehouse with stored features and a saved preference model."""
    warehouse = _build_warehouse_with_examples(inputs)
    training.fit_model(warehouse)
    return warehouse


def training_sets_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled pairs as sparse text with a 60/20/20 train/validation/test split."""
    warehouse = Warehouse.temporary(spark)
    examples = training.prepare_examples(Inputs.from_folder(spark, data_dir), warehouse)
    training.export_text_sets(warehouse)
    return examples.drop("lot")


def preference_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then predict a probability for each labelled example."""
    return training.train_model(
        _build_warehouse_with_examples(Inputs.from_folder(spark, data_dir))
    )


def preference_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed preference rates per split, in ten equal-width bins."""
    return calibration(preference_model_train(spark, data_dir), ["split"])


def preference_model_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return losses and validation AUC per epoch, and save the best epoch's model."""
    return training.train_keeping_best_epoch(
        _build_warehouse_with_examples(Inputs.from_folder(spark, data_dir))
    )


def preference_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the epoch count and L2 penalty on validation AUC, and test only the selected model."""
    return training.tune_model(
        _build_warehouse_with_examples(Inputs.from_folder(spark, data_dir))
    )


def preference_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trained model as a table of each feature's weight and latent factors."""
    return training.export_weights(
        build_trained_warehouse(Inputs.from_folder(spark, data_dir))
    )


def preference_model_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with purchase amount and long-term brand attributes as additional features."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    training.prepare_examples_and_profiles(inputs, warehouse)
    return training.train_with_profiles(warehouse)


def preference_model_warm_start(
    spark: SparkSession, data_dir: str, new_day: str = HISTORY_END
) -> DataFrame:
    """Train on the history before `new_day`, then warm-start from that model with the day added.

    Returns one row per feature of the new model, with its index and weight from the previous day.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    inputs.require(*TRAINING_INPUTS)
    previous = warehouse.for_date(parse_date(new_day) - timedelta(days=1))
    current = warehouse.for_date(new_day)

    def train_previous_day() -> None:
        training.prepare_examples(inputs.history_before(new_day), previous)
        training.fit_model(previous)

    run_in_parallel(
        spark, train_previous_day, lambda: training.prepare_examples(inputs, current)
    )
    return training.continue_training(current, previous)


def _dated_examples(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    inputs.require("daily_brand_target", *FEATURE_INPUTS)
    run_in_parallel(
        inputs.spark,
        lambda: backfill_feature_history(inputs, warehouse),
        lambda: publish_layout(warehouse, current_layout(inputs)),
    )
    return training.dated_examples(inputs, warehouse)


def point_in_time_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to the features known before its date, and split 60/20/20 by time."""
    inputs = Inputs.from_folder(spark, data_dir)
    return _dated_examples(inputs, Warehouse.temporary(spark)).drop("lot")


DATED_EXAMPLES_SQL = f"""
WITH versions AS MATERIALIZED ({FEATURE_VERSIONS_SQL}),
dated_labels AS (
    SELECT pcid, brand, dt, is_prefer AS label,
           100 * (rank() OVER (ORDER BY dt) - 1) // count(*) OVER () AS earlier
    FROM daily_brand_target WHERE is_prefer IN (0, 1)
)
SELECT pcid, brand, dt, label,
       CASE WHEN earlier < 60 THEN 'train' WHEN earlier < 80 THEN 'validate' ELSE 'test' END
           AS split,
       label || ' ' || c.feat1 || ' ' || b.feat1 || if(list_has_any(c.feat2, b.feat2),
           ' ' || (SELECT max(ismatch) FROM ({FEATURE_LAYOUT_SQL})) || ':1', '') AS line
FROM dated_labels
LEFT JOIN (FROM versions WHERE kind = 'customer') c
    ON c.id = pcid AND c.valid_from < dt AND dt <= coalesce(c.valid_to, '~')
LEFT JOIN (FROM versions WHERE kind = 'brand') b
    ON b.id = brand AND b.valid_from < dt AND dt <= coalesce(b.valid_to, '~')
"""


def preference_model_forward_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earliest days of `point_in_time_examples` and return the AUC per split."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse[outputs.TRAINING_EXAMPLES].write(_dated_examples(inputs, warehouse))
    label_counts = training.train_model(warehouse).selectExpr(
        "split", "probability AS score", "label AS positives", "1 - label AS negatives"
    )
    return auc(label_counts, ["split"])


def affinity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, overall and per customer, for the two untrained baseline scorers."""
    inputs = Inputs.from_folder(spark, data_dir)
    labels, *_ = inputs.require(*TRAINING_INPUTS)
    return baseline_auc(labels, current_features(inputs))


LABELLED_LINES_SQL = pair_features_sql(
    "SELECT pcid AS userid, brand, is_prefer AS label FROM brand_target WHERE is_prefer IN (0, 1)"
)


def _rank_sum_auc_sql(group_by: str) -> str:
    return f"""
    SELECT {group_by}, positives, negatives,
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT {group_by}, count(*) FILTER (label = 1) AS positives,
                 count(*) FILTER (label = 0) AS negatives, sum(label * mid_rank) AS rank_sum
          FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                       + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
                FROM scores)
          GROUP BY {group_by})
    """


BASELINE_AUC_SQL = f"""
WITH labelled AS ({LABELLED_LINES_SQL}),
scores AS (
    SELECT 'affinity' AS scorer, userid, label, affinity AS score FROM labelled
    UNION ALL SELECT 'match', userid, label, is_match::INT FROM labelled
),
per_customer AS (
    SELECT scorer, count(auc) AS customers, avg(auc) AS customer_auc
    FROM ({_rank_sum_auc_sql("scorer, userid")}) GROUP BY scorer
)
SELECT scorer, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc,
       coalesce(customers, 0) AS customers, customer_auc
FROM (VALUES ('match'), ('affinity')) scorers(scorer)
LEFT JOIN ({_rank_sum_auc_sql("scorer")}) USING (scorer) LEFT JOIN per_customer USING (scorer)
"""

"""Jobs that build training sets, and train, evaluate and export the preference model.

The jobs share one warehouse: training reads the layout and the examples stored there.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brandloom.functions.sparse_text import strip_label
from brandloom.models.attributes import ATTRIBUTES, AttributeScaling, with_attributes
from brandloom.models.preference import PreferenceModel, sigmoid
from brandloom.models.preference_training import (
    TrainingSettings,
    score_examples,
    train_epochs,
    train_l2_grid,
)
from brandloom.operators.examples import (
    DEFAULT_SEED,
    SPLITS,
    assign_splits,
    assign_splits_by_day,
    training_examples,
)
from brandloom.operators.metrics import auc
from brandloom.plans.features import (
    FEATURE_INPUTS,
    features_as_of,
    publish_features,
    stored_features,
    load_layout,
)
from brandloom.plans.profiles import (
    PROFILE_INPUTS,
    publish_brand_profiles,
    publish_customer_profiles,
)
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import materialize
from brandloom.sources.tables import Table, TableSpec, Warehouse
from brandloom.sources.text_files import write_line_sets

TRAINING_INPUTS = ("brand_target", *FEATURE_INPUTS)
TEXT_SETS = "text_sets"
TUNING_EPOCHS = (10, 30)
TUNING_L2_WEIGHTS = (0.0002, 0.002, 0.02)
WARM_START = TrainingSettings(epochs=3)

_EXAMPLE_COUNTS = (
    "count(*) AS examples",
    "count(line) AS lines",
    "count(if(split = 'train', line, NULL)) AS train_lines",
)


def _replace_examples(warehouse: Warehouse, examples: DataFrame) -> DataFrame:
    """Overwrite and return training_examples, collecting `example_counts` during the write."""
    table = warehouse[outputs.TRAINING_EXAMPLES]
    observation = Observation()
    stored_df = table.overwrite(
        examples.observe(observation, *map(F.expr, _EXAMPLE_COUNTS))
    )
    table.write_report(**observation.get)
    return stored_df


def example_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the `examples`, `lines` and `train_lines` counts for the stored examples.

    The table is scanned only if it has no report.
    """
    table = warehouse[outputs.TRAINING_EXAMPLES]
    if table.has_report():
        return table.read_report()
    return table.read().selectExpr(*_EXAMPLE_COUNTS).first().asDict()


def store_examples(
    inputs: Inputs, warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the labels, join the stored features, and overwrite training_examples."""
    split_labels = assign_splits(inputs["brand_target"], seed)
    examples = training_examples(split_labels, stored_features(warehouse))
    return _replace_examples(warehouse, examples)


def dated_examples(
    inputs: Inputs, warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the dated labels by day, and join the stored features as of the previous day.

    Current features include activity after the label date, and that leakage inflates metrics.
    These examples are point-in-time correct and can be stored as training_examples.
    """
    split_labels = assign_splits_by_day(inputs["daily_brand_target"], seed)
    return training_examples(split_labels, features_as_of(warehouse, split_labels))


def prepare_examples(
    inputs: Inputs, warehouse: Warehouse, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Like `store_examples`, but also publish the features for a warehouse that has none yet."""
    inputs.require(*TRAINING_INPUTS)
    features, split_labels = run_in_parallel(
        inputs.spark,
        lambda: publish_features(inputs, warehouse),
        lambda: assign_splits(inputs["brand_target"], seed),
    )
    return _replace_examples(warehouse, training_examples(split_labels, features))


def prepare_examples_and_profiles(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write all the tables that `train_with_profiles` reads."""
    inputs.require(*TRAINING_INPUTS, *PROFILE_INPUTS)
    run_in_parallel(
        inputs.spark,
        lambda: prepare_examples(inputs, warehouse),
        lambda: publish_customer_profiles(inputs, warehouse),
        lambda: publish_brand_profiles(inputs, warehouse),
    )


def export_text_sets(warehouse: Warehouse) -> None:
    """Overwrite the text_sets/train, validate and test directories with the stored example lines.

    All three are swapped atomically, so a failure never leaves a mix of old and new splits.
    """
    table = warehouse[TableSpec(TEXT_SETS, "line string", file_format="text")]
    staging_dir = table.new_version()
    write_line_sets(
        warehouse[outputs.TRAINING_EXAMPLES].read(), staging_dir, "split", SPLITS
    )
    table.switch_to(staging_dir)


def save_model(model: PreferenceModel, table: Table) -> None:
    table.write(model.to_rows(table.spark))


def load_model(table: Table) -> PreferenceModel:
    return PreferenceModel.from_rows(table.read())


def _read_example_lines(warehouse: Warehouse) -> DataFrame:
    return warehouse[outputs.TRAINING_EXAMPLES].read().filter("line IS NOT NULL")


def _init_model(
    warehouse: Warehouse, settings: TrainingSettings, num_attributes: int = 0
) -> PreferenceModel:
    codes = load_layout(warehouse).codes()
    return PreferenceModel.untrained(
        codes, settings.factors, settings.seed, num_attributes
    )


def _with_probability(lines: DataFrame, model: PreferenceModel) -> DataFrame:
    scored = lines.withColumn(
        "probability", sigmoid(model.score_text(strip_label("line")))
    )
    return scored.drop("line", "lot")


def _compute_aucs(
    lines: DataFrame, split: str, models: Sequence[PreferenceModel]
) -> list[float | None]:
    """Compute each model's exact ROC AUC on one split in a single pass."""
    scored = score_examples(lines.filter(F.col("split") == split), models)
    counts = scored.selectExpr(
        "model", "score", "label AS positives", "1 - label AS negatives"
    )
    auc_by_model = dict(auc(counts, ["model"]).select("model", "auc").collect())
    return [auc_by_model.get(index) for index in range(len(models))]


def _best_auc_index(aucs: Sequence[float | None]) -> int:
    """Return the index of the highest AUC. None ranks last, and ties go to the lowest index."""
    return max(
        range(len(aucs)), key=lambda index: -1 if aucs[index] is None else aucs[index]
    )


def _report_frame(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows), columns)


def fit_model(
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    best_epoch: bool = False,
    previous: Warehouse | None = None,
) -> int:
    """Train from scratch or warm-start from the model in `previous`. Save the last epoch's model
    for serving, or the best if `best_epoch` is set, and return its 1-based epoch number.
    """
    lines = _read_example_lines(warehouse)
    initial_model = _init_model(warehouse, settings)
    if previous is not None:
        previous_model = load_model(previous[outputs.PREFERENCE_MODEL])
        initial_model = previous_model.carried_over(
            initial_model.categories, settings.seed
        )
    train_line_count = example_counts(warehouse)["train_lines"]
    models = train_epochs(lines, initial_model, settings, train_lines=train_line_count)
    index = (
        _best_auc_index(_compute_aucs(lines, "validate", models))
        if best_epoch
        else len(models) - 1
    )
    save_model(models[index], warehouse[outputs.PREFERENCE_MODEL])
    return index + 1


def train_model(
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    best_epoch: bool = False,
    previous: Warehouse | None = None,
) -> DataFrame:
    """Run `fit_model`, then reload the model to report validation AUC and overwrite
    test_probabilities. Returns pcid, brand, label, split and probability for all example lines.
    """
    epoch = fit_model(warehouse, settings, best_epoch, previous)
    table = warehouse[outputs.PREFERENCE_MODEL]
    lines = _read_example_lines(warehouse)
    model = load_model(table)
    scored = _with_probability(lines, model)
    [validation_auc], _ = run_in_parallel(
        warehouse.spark,
        lambda: _compute_aucs(lines, "validate", [model]),
        lambda: warehouse[outputs.TEST_PROBABILITIES].overwrite(
            scored.filter("split = 'test'")
        ),
    )
    lineage = {"epoch": epoch, "continued_from": previous and previous.root.path}
    table.write_report(
        settings=asdict(settings), validate_auc=validation_auc, **lineage
    )
    return scored


def train_keeping_best_epoch(
    warehouse: Warehouse, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train for all epochs and save the model from the epoch with the best validation AUC.

    Returns epoch, line_count, train_loss, validate_loss, validate_auc and best.
    """
    lines = _read_example_lines(warehouse)
    models = train_epochs(lines, _init_model(warehouse, settings), settings)
    log_loss = F.expr(
        "avg(greatest(score, 0) - label * score + log1p(exp(-abs(score))))"
    )
    scored = score_examples(lines.filter("split != 'test'"), models)
    aucs, loss_rows, line_count = run_in_parallel(
        warehouse.spark,
        lambda: _compute_aucs(lines, "validate", models),
        scored.groupBy("split", "model").agg(log_loss).collect,
        lines.count,
    )
    losses = {(split, index): mean_loss for split, index, mean_loss in loss_rows}
    best = _best_auc_index(aucs)
    table = warehouse[outputs.PREFERENCE_MODEL]
    save_model(models[best], table)
    table.write_report(
        settings=asdict(settings), epoch=best + 1, validate_auc=aucs[best]
    )
    rows = [
        {
            "epoch": index + 1,
            "line_count": line_count,
            "train_loss": losses.get(("train", index)),
            "validate_loss": losses.get(("validate", index)),
            "validate_auc": validation_auc,
            "best": index == best,
        }
        for index, validation_auc in enumerate(aucs)
    ]
    schema = (
        "epoch int, line_count bigint, train_loss double, validate_loss double, "
        "validate_auc double, best boolean"
    )
    return _report_frame(warehouse.spark, rows, schema)


def tune_model(
    warehouse: Warehouse,
    epochs: Sequence[int] = TUNING_EPOCHS,
    l2_weights: Sequence[float] = TUNING_L2_WEIGHTS,
    base: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Grid-search epoch counts and L2 weights; save and test the best model by validation AUC.

    Shorter runs are prefixes of the longest run, and all L2 weights are trained together, so the
    grid takes only as many passes as its longest run. Returns one row per combination.
    """
    lines = _read_example_lines(warehouse)
    max_epoch_settings = replace(base, epochs=max(epochs))
    runs = train_l2_grid(
        lines, _init_model(warehouse, base), max_epoch_settings, l2_weights
    )
    grid = [
        replace(base, epochs=n, l2_weight=weight)
        for n, weight in product(epochs, l2_weights)
    ]
    models = [run[n - 1] for n, run in product(epochs, runs)]
    aucs = _compute_aucs(lines, "validate", models)
    best = _best_auc_index(aucs)
    table = warehouse[outputs.PREFERENCE_MODEL]
    [test_auc], line_count, _ = run_in_parallel(
        warehouse.spark,
        lambda: _compute_aucs(lines, "test", [models[best]]),
        lines.count,
        lambda: save_model(models[best], table),
    )
    table.write_report(
        settings=asdict(grid[best]), validate_auc=aucs[best], test_auc=test_auc
    )
    rows = [
        {
            "setting": index + 1,
            "epochs": settings.epochs,
            "l2_weight": settings.l2_weight,
            "line_count": line_count,
            "validate_auc": aucs[index],
            "chosen": index == best,
            "test_auc": test_auc if index == best else None,
        }
        for index, settings in enumerate(grid)
    ]
    schema = (
        "setting int, epochs int, l2_weight double, line_count bigint, validate_auc double, "
        "chosen boolean, test_auc double"
    )
    return _report_frame(warehouse.spark, rows, schema)


def train_with_profiles(
    warehouse: Warehouse, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train with the stored profile attributes as extra features; save the model and its scaling.

    Returns the keys, label, unscaled attributes, split and probability for all example lines.
    """
    profiles = (
        warehouse[t].read() for t in (outputs.CUSTOMER_PROFILES, outputs.BRAND_PROFILES)
    )
    examples = materialize(
        with_attributes(_read_example_lines(warehouse), *profiles), compression="zstd"
    )
    scaling = AttributeScaling.fit(
        examples.filter("split = 'train'"), load_layout(warehouse).width
    )
    extend = partial(scaling.extend, text="line")
    lines = extend(examples)
    initial_model = _init_model(warehouse, settings, len(ATTRIBUTES))
    model = train_epochs(examples, initial_model, settings, extend)[-1]
    table = warehouse[outputs.PROFILE_MODEL]
    [val_auc], _ = run_in_parallel(
        warehouse.spark,
        lambda: _compute_aucs(lines, "validate", [model]),
        lambda: save_model(model, table),
    )
    table.write_report(
        settings=asdict(settings), scaling=asdict(scaling), validate_auc=val_auc
    )
    scored = _with_probability(lines, model)
    return scored.select("pcid", "brand", "label", *ATTRIBUTES, "split", "probability")


def continue_training(
    warehouse: Warehouse, previous: Warehouse, settings: TrainingSettings = WARM_START
) -> DataFrame:
    """Warm-start from the model in `previous`, train on this warehouse's examples, and save.

    Returns each new parameter with the same feature's `previous_index` and `previous_weight`
    (null for a new category), plus the validation AUC before and after training.
    """
    previous_table = previous[outputs.PREFERENCE_MODEL]
    table = warehouse[outputs.PREFERENCE_MODEL]
    previous_model = load_model(previous_table)
    lines = _read_example_lines(warehouse)
    initial_model = previous_model.carried_over(
        load_layout(warehouse).codes(), settings.seed
    )
    model = train_epochs(lines, initial_model, settings)[-1]
    aucs = dict(
        zip(
            ("start_auc", "validate_auc"),
            _compute_aucs(lines, "validate", [initial_model, model]),
        )
    )
    save_model(model, table)
    table.write_report(
        settings=asdict(settings), continued_from=previous_table.folder.path, **aucs
    )
    previous_df = previous_model.to_rows(warehouse.spark).selectExpr(
        "block AS previous_block",
        "cate1 AS previous_cate1",
        "feature_index AS previous_index",
        "weight AS previous_weight",
    )
    return (
        table.read()
        .join(
            previous_df,
            F.expr("block = previous_block AND cate1 <=> previous_cate1"),
            "left",
        )
        .drop("previous_block", "previous_cate1")
        .withColumns(
            {name: F.lit(value).cast("double") for name, value in aucs.items()}
        )
    )


def export_weights(warehouse: Warehouse) -> DataFrame:
    """Load and validate the saved model, and write it as the Parquet table model_weights."""
    model = load_model(warehouse[outputs.PREFERENCE_MODEL])
    return warehouse[outputs.MODEL_WEIGHTS].overwrite(model.to_rows(warehouse.spark))

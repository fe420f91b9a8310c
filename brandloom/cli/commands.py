"""CLI commands. Each is a function of the inputs, the warehouse and its own options.

The function name becomes the command name and the docstring its help text. Each additional
parameter maps to an option in `options.OPTIONS`, which is required unless it has a default.
"""

from collections.abc import Callable
from datetime import date

from brandloom.functions.days import Days
from brandloom.models.preference_training import TrainingSettings
from brandloom.operators.dwell import Eligibility, to_candidate_lists
from brandloom.operators.examples import DEFAULT_SEED
from brandloom.operators.page_dwell import IDLE_SECONDS
from brandloom.operators.quality import quality_report
from brandloom.operators.rerank import rerank_lists
from brandloom.plans import (
    dwell,
    exchange,
    features,
    loads,
    profiles,
    recall,
    refresh,
    serving,
    training,
)
from brandloom.plans.daily_batch import BATCH_INPUTS, BatchSettings, run_daily_batch
from brandloom.plans.daily_loop import run_daily_loop, update_from_log
from brandloom.plans.end_to_end import recommend_from_behaviour
from brandloom.plans.features import RunningTables
from brandloom.queries.listing import QUERIES
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import TableSpec, Warehouse
from brandloom.streaming import jobs
from brandloom.streaming.arrivals import BATCH_BYTES, read_input_stream

COMMANDS: dict[str, Callable[..., None]] = {}

TRAINING_METHODS = {
    "last-epoch": training.train_model,
    "best-epoch": training.train_keeping_best_epoch,
    "with-profiles": training.train_with_profiles,
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command under its hyphenated name."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _resolve_model_warehouse(
    warehouse: Warehouse, model_date: date | None
) -> Warehouse:
    """Locate the model and features: the daily batch's for `model_date`, else those of `train`."""
    return warehouse if model_date is None else warehouse.for_date(model_date)


@command
def daily_batch(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    stop_after: str | None = None,
    afresh: bool = False,
    refreshed: bool = False,
    epochs: int = TrainingSettings.epochs,
    learning_rate: float = TrainingSettings.learning_rate,
    l2_weight: float = TrainingSettings.l2_weight,
    examples_per_shard: int = TrainingSettings.examples_per_shard,
    best_epoch: bool = False,
    continue_from: date | None = None,
) -> None:
    """Run or resume the daily batch: recall, features, training sets, model and re-ranking."""
    training_settings = TrainingSettings(
        epochs, learning_rate, l2_weight, examples_per_shard=examples_per_shard
    )
    settings = BatchSettings(training_settings, best_epoch, continue_from, refreshed)
    run_daily_batch(inputs, warehouse, target_date, stop_after, afresh, settings)


@command
def daily_loop(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    customer_table: str = RunningTables.customer_table,
    brand_table: str = RunningTables.brand_table,
    epochs: int = TrainingSettings.epochs,
    learning_rate: float = TrainingSettings.learning_rate,
    l2_weight: float = TrainingSettings.l2_weight,
    examples_per_shard: int = TrainingSettings.examples_per_shard,
    best_epoch: bool = False,
    continue_from: date | None = None,
) -> None:
    """Update history tables and features from one day of events, then publish new brand lists."""
    training_settings = TrainingSettings(
        epochs, learning_rate, l2_weight, examples_per_shard=examples_per_shard
    )
    settings = BatchSettings(training_settings, best_epoch, continue_from)
    tables = RunningTables(customer_table, brand_table)
    run_daily_loop(inputs, warehouse, target_date, settings, tables)


@command
def deliver_log(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    customer_table: str = RunningTables.customer_table,
    brand_table: str = RunningTables.brand_table,
) -> None:
    """Add events received through a date to the three history tables and incremental features."""
    update_from_log(
        inputs, warehouse, target_date, RunningTables(customer_table, brand_table)
    )


@command
def recommend(inputs: Inputs, warehouse: Warehouse, target_date: date) -> None:
    """Publish each customer's top brand without upstream candidates or labels."""
    recommend_from_behaviour(inputs, warehouse, target_date)


@command
def check_inputs(inputs: Inputs) -> None:
    """Print row counts, duplicates, nulls and orphaned keys for the daily batch's inputs."""
    quality_report(dict(zip(BATCH_INPUTS, inputs.require(*BATCH_INPUTS)))).show(
        truncate=False
    )


@command
def ingest_events(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date | None = None,
    start_date: date | None = None,
) -> None:
    """Deduplicate the full event log or a date range, and accept or quarantine each event."""
    if start_date and not target_date:
        raise ValueError("a start date needs a target date")
    date_range = (
        Days.between(start_date or target_date, target_date) if target_date else None
    )
    loads.ingest_events(inputs, warehouse, date_range)


@command
def load_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    kind: str,
    mode: str,
    target_date: date,
    start_date: date | None = None,
    output_table: str | None = None,
) -> None:
    """Aggregate the event log into a daily table, for all days since a start date or one day."""
    loads.load_daily(
        inputs, warehouse, kind, mode, target_date, start_date, output_table
    )


@command
def merge_history(
    inputs: Inputs, warehouse: Warehouse, start_date: date, target_date: date
) -> None:
    """Merge the event counts for a date range into the customer and brand history."""
    loads.merge_log_into_history(
        inputs, warehouse, Days.between(start_date, target_date)
    )


@command
def publish_profiles(inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish the long-term attributes of customers and brands."""
    inputs.require(*profiles.PROFILE_INPUTS)
    profiles.publish_customer_profiles(inputs, warehouse)
    profiles.publish_brand_profiles(inputs, warehouse)


@command
def publish_labels(inputs: Inputs, warehouse: Warehouse) -> None:
    """Label the top half of each customer's brands by clicks as preferred."""
    profiles.publish_labels(inputs, warehouse)


@command
def sketch_visitors(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    start_date: date | None = None,
) -> None:
    """Write mergeable sketches of each brand's visitors, for one day or a date range."""
    date_range = Days.between(start_date or target_date, target_date)
    profiles.store_visitor_sketches(inputs, warehouse, date_range)


@command
def publish_recall(inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish each customer's top ten brands over the full history."""
    recall.publish_recall_lists(inputs, warehouse)


@command
def update_window_recall(
    inputs: Inputs, warehouse: Warehouse, target_date: date
) -> None:
    """Advance the rolling seven-day recall lists to a date and write the changes."""
    inputs.require(*recall.RECALL_INPUTS, *recall.CATALOG_INPUTS)
    recall.update_window_lists(
        inputs, warehouse, recall.current_catalog(inputs), target_date
    )


@command
def publish_features(inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish the feature layout and the customer and brand features."""
    features.publish_features(inputs, warehouse)


@command
def publish_share_matrix(inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish the customers' category shares, pivoted to one column per category."""
    features.publish_share_matrix(inputs, warehouse)


@command
def refresh_features(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    start_date: date | None = None,
    customer_table: str = RunningTables.customer_table,
    brand_table: str = RunningTables.brand_table,
) -> None:
    """Update the incremental features with new data from one day or a date range."""
    date_range = Days.between(start_date or target_date, target_date)
    refresh.refresh_features(
        inputs, warehouse, date_range, RunningTables(customer_table, brand_table)
    )


@command
def backfill_features(inputs: Inputs, warehouse: Warehouse) -> None:
    """Backfill dated versions of the customer and brand features for every past day."""
    features.backfill_feature_history(inputs, warehouse)


@command
def export_training_sets(
    inputs: Inputs, warehouse: Warehouse, seed: int = DEFAULT_SEED, by_day: bool = False
) -> None:
    """Split the labels 60/20/20 and write them with the published features as sparse text."""
    if by_day:
        warehouse[outputs.TRAINING_EXAMPLES].write(
            training.dated_examples(inputs, warehouse, seed)
        )
    else:
        training.store_examples(inputs, warehouse, seed)
    training.export_text_sets(warehouse)


@command
def train(
    warehouse: Warehouse,
    method: str = "last-epoch",
    epochs: int = TrainingSettings.epochs,
    learning_rate: float = TrainingSettings.learning_rate,
    l2_weight: float = TrainingSettings.l2_weight,
    factors: int = TrainingSettings.factors,
    examples_per_shard: int = TrainingSettings.examples_per_shard,
    seed: int = DEFAULT_SEED,
) -> None:
    """Train the preference model on the exported training sets and save it."""
    settings = TrainingSettings(
        epochs,
        learning_rate,
        l2_weight,
        factors,
        examples_per_shard=examples_per_shard,
        seed=seed,
    )
    TRAINING_METHODS[method](warehouse, settings)


@command
def tune(warehouse: Warehouse) -> None:
    """Tune epochs and L2 weight on validation AUC, save the best model and print all trials."""
    training.tune_model(warehouse).show()


@command
def continue_training(
    warehouse: Warehouse,
    model_date: date | None = None,
    epochs: int = training.WARM_START.epochs,
) -> None:
    """Train on the exported training sets, warm-starting from a saved model."""
    model_warehouse = _resolve_model_warehouse(warehouse, model_date)
    training.continue_training(
        warehouse, model_warehouse, TrainingSettings(epochs=epochs)
    )


@command
def export_weights(warehouse: Warehouse, model_date: date | None = None) -> None:
    """Export a saved model's weights to a Parquet table alongside the model."""
    training.export_weights(_resolve_model_warehouse(warehouse, model_date))


@command
def rerank(
    inputs: Inputs,
    warehouse: Warehouse,
    model_date: date | None = None,
    with_profiles: bool = False,
) -> None:
    """Publish each customer's top eight candidates, ranked by a saved model."""
    candidates_df, *_ = inputs.require(*serving.SERVING_INPUTS)
    ranker = serving.Ranker.load(
        _resolve_model_warehouse(warehouse, model_date), with_profiles
    )
    serving.publish_rerank_lists(
        warehouse, ranker, candidates_df, recall.current_catalog(inputs)
    )


@command
def top_brand(
    inputs: Inputs,
    warehouse: Warehouse,
    model_date: date | None = None,
    with_profiles: bool = False,
) -> None:
    """Publish the top-ranked candidate to display to each customer."""
    candidates_df, *_ = inputs.require(*serving.SERVING_INPUTS)
    ranker = serving.Ranker.load(
        _resolve_model_warehouse(warehouse, model_date), with_profiles
    )
    serving.publish_top_brand(
        warehouse, ranker, candidates_df, recall.current_catalog(inputs)
    )


@command
def rank_all_brands(
    inputs: Inputs,
    warehouse: Warehouse,
    model_date: date | None = None,
    with_profiles: bool = False,
) -> None:
    """Publish each customer's top eight among all brands eligible for display."""
    ranker = serving.Ranker.load(
        _resolve_model_warehouse(warehouse, model_date), with_profiles
    )
    top_brands_df = ranker.best_of_catalog(recall.current_catalog(inputs))
    warehouse[outputs.ALL_BRAND_RANKING].overwrite(top_brands_df)


@command
def rerank_by_affinity(inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish the top eight candidates by overlap of category shares, without a model."""
    serving.publish_affinity_lists(inputs, warehouse)


@command
def measure_dwell(
    inputs: Inputs, warehouse: Warehouse, idle_seconds: int = IDLE_SECONDS
) -> None:
    """Write every product view with its dwell time, derived where missing from the event log."""
    dwell.measure_page_dwell(inputs, warehouse, idle_seconds)


@command
def dwell_recall(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    min_visitors: int | None = None,
    min_brands: int = Eligibility.min_brands,
) -> None:
    """Train the dwell model for a date and publish ten candidate brands per customer."""
    rule = Eligibility(min_visitors=min_visitors, min_brands=min_brands)
    dwell.publish_dwell_recall(inputs, warehouse, target_date, rule)


@command
def dwell_new_customers(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    model_date: date,
    min_visitors: int | None = None,
    min_brands: int = Eligibility.min_brands,
) -> None:
    """Publish candidates for the customers that an earlier date's dwell model hasn't seen."""
    rule = Eligibility(min_visitors=min_visitors, min_brands=min_brands)
    window = dwell.DwellWindows.of(inputs, Days.only(target_date), rule)
    top_brands_df = dwell.recall_new_customers(window, warehouse, model_date)
    warehouse[outputs.NEW_CUSTOMER_LISTS].overwrite(to_candidate_lists(top_brands_df))


@command
def dwell_backfill(
    inputs: Inputs,
    warehouse: Warehouse,
    start_date: date,
    target_date: date,
    min_visitors: int | None = None,
    min_brands: int = Eligibility.min_brands,
) -> None:
    """Backfill the dwell model's input for every target date in a range."""
    rule = Eligibility(min_visitors=min_visitors, min_brands=min_brands)
    dwell.backfill_windows(
        inputs, warehouse, Days.between(start_date, target_date), rule
    )


@command
def dwell_holdout(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: date,
    min_visitors: int | None = None,
    min_brands: int = Eligibility.min_brands,
) -> None:
    """Report the dwell model's error on held-out pairs against a mean baseline."""
    rule = Eligibility(min_visitors=min_visitors, min_brands=min_brands)
    pairs_df = dwell.DwellWindows.of(inputs, Days.only(target_date), rule).model_input()
    dwell.evaluate_on_holdout(pairs_df, warehouse)


@command
def export_candidates(inputs: Inputs, warehouse: Warehouse) -> None:
    """Export the candidates with the published features as sparse text for scoring."""
    stored_features = features.stored_features(warehouse)
    exchange.export_candidate_vectors(
        warehouse, inputs["candidate_lists"], stored_features
    )


@command
def score_text(
    warehouse: Warehouse, files: str, model_date: date | None = None
) -> None:
    """Score unlabelled sparse text files with a saved model, writing one score per line."""
    model = training.load_model(
        _resolve_model_warehouse(warehouse, model_date)[outputs.PREFERENCE_MODEL]
    )
    exchange.score_text_files(warehouse, model, files)


@command
def attach_scores(warehouse: Warehouse, files: str) -> None:
    """Join score-only files to the exported candidates by line position."""
    scores_df = exchange.attach_scores(
        warehouse[outputs.CANDIDATE_VECTORS].read(), files
    )
    warehouse[outputs.ATTACHED_SCORES].overwrite(scores_df)


@command
def rerank_with_scores(inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish each customer's top eight candidates by the attached scores."""
    scores_df = warehouse[outputs.ATTACHED_SCORES].read()
    catalog = recall.current_catalog(inputs)
    warehouse[outputs.RERANK_LISTS].overwrite(rerank_lists(scores_df, catalog))


@command
def import_examples(warehouse: Warehouse, files: str) -> None:
    """Parse labelled sparse text files, quarantining malformed lines."""
    exchange.import_examples(warehouse, files, features.load_layout(warehouse))


@command
def rerank_with_weights(inputs: Inputs, warehouse: Warehouse, files: str) -> None:
    """Re-rank with externally trained model parameters read from Parquet files."""
    candidates_df, *_ = inputs.require(*serving.SERVING_INPUTS)
    params_df = inputs.spark.read.parquet(files)
    stored_features = features.stored_features(warehouse)
    catalog = recall.current_catalog(inputs)
    entries_df = exchange.rerank_with_parameters(
        params_df, candidates_df, stored_features, catalog
    )
    warehouse[outputs.IMPORTED_MODEL_ENTRIES].overwrite(entries_df)


@command
def stream_counts(
    inputs: Inputs,
    warehouse: Warehouse,
    stream: str,
    files: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Update daily counts, dwell windows, customer shares or recall from a file stream."""
    job = jobs.COUNTING_STREAMS[stream]
    stream_df = read_input_stream(inputs.spark, files, job.arriving, batch_bytes)
    job.start(stream_df, inputs[job.static], warehouse, interval).awaitTermination()


@command
def stream_rerank(
    inputs: Inputs,
    warehouse: Warehouse,
    files: str,
    model_date: date | None = None,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Update each customer's top eight candidates from a file stream of candidate lists."""
    ranker = serving.Ranker.load(_resolve_model_warehouse(warehouse, model_date))
    stream_df = read_input_stream(inputs.spark, files, "candidate_lists", batch_bytes)
    catalog = recall.current_catalog(inputs)
    jobs.start_rerank_stream(
        stream_df, ranker, catalog, warehouse, interval
    ).awaitTermination()


@command
def snapshot(warehouse: Warehouse, table: str) -> None:
    """Write the current rows of an incremental table to the plain ORC table TABLE_snapshot."""
    snapshot_df = warehouse[outputs.SNAPSHOTS[table]].read()
    warehouse[TableSpec.like(f"{table}_snapshot", snapshot_df)].write(snapshot_df)


@command
def query(warehouse: Warehouse, name: str, data_dir: str) -> None:
    """Run a standalone query, such as a backtest, and write its result to results/NAME."""
    result_df = QUERIES[name](warehouse.spark, data_dir)
    warehouse.subfolder("results")[
        TableSpec.like(name, result_df, "parquet")
    ].overwrite(result_df)

"""The daily batch: recall, features, training sets, model and re-ranked lists for one date.

Each stage writes to the run directory, `runs/<date>`, publishes consumer-facing tables to the
warehouse root, and is only then marked complete. A restart skips completed stages and reruns
the rest from scratch, regardless of partial output. Stages read only their own date's tables,
which isolates runs for different dates.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from brandloom.models.preference_training import TrainingSettings
from brandloom.plans import features, recall, serving, training
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.files import Location
from brandloom.sources.inputs import Inputs
from brandloom.sources.tables import Run, TableSpec, Warehouse

log = logging.getLogger(__name__)

BATCH_INPUTS = tuple(
    dict.fromkeys(
        recall.RECALL_INPUTS + training.TRAINING_INPUTS + serving.SERVING_INPUTS
    )
)


class StageFailed(RuntimeError):
    """Raised when a stage fails. Rerunning the batch resumes from that stage."""


@dataclass(frozen=True)
class BatchSettings:
    """Training options for the batch. `best_epoch` keeps the best epoch instead of the last, and
    `continue_from` is the run date of a model to warm-start from. With `refreshed`, the batch uses
    the warehouse's incremental features instead of recomputing them from the history.
    """

    training: TrainingSettings = TrainingSettings()
    best_epoch: bool = False
    continue_from: str | date | None = None
    refreshed: bool = False


@dataclass(frozen=True)
class Stage:
    """A batch stage. `run` takes the inputs, run tables and settings, and returns a row count."""

    name: str
    run: Callable[[Inputs, Run, BatchSettings], int]
    publishes: tuple[TableSpec, ...] = ()


def _recall(inputs: Inputs, run: Run, settings: BatchSettings) -> int:
    return recall.publish_recall_lists(inputs, run).count()


def _layout(inputs: Inputs, run: Run, settings: BatchSettings) -> int:
    if settings.refreshed:
        return features.adopt_incremental_features(run).count()
    return features.publish_layout(run, features.current_layout(inputs)).count()


def _customer_features(inputs: Inputs, run: Run, settings: BatchSettings) -> int:
    return features.publish_customer_features(
        inputs, run, features.load_layout(run)
    ).count()


def _brand_features(inputs: Inputs, run: Run, settings: BatchSettings) -> int:
    return features.publish_brand_features(
        inputs, run, features.load_layout(run)
    ).count()


def _training_sets(inputs: Inputs, run: Run, settings: BatchSettings) -> int:
    training.store_examples(inputs, run)
    training.export_text_sets(run)
    return training.example_counts(run)["examples"]


def _model(inputs: Inputs, run: Run, settings: BatchSettings) -> int:
    previous_run = settings.continue_from and run.warehouse.for_date(
        settings.continue_from
    )
    training.train_model(run, settings.training, settings.best_epoch, previous_run)
    return training.example_counts(run)["lines"]


def _rerank(inputs: Inputs, run: Run, settings: BatchSettings) -> int:
    ranker, catalog = run_in_parallel(
        inputs.spark,
        lambda: serving.Ranker.load(run),
        lambda: recall.current_catalog(inputs),
    )
    return serving.publish_rerank_lists(
        run, ranker, inputs["candidate_lists"], catalog
    ).count()


RECALL = Stage("recall_lists_publish", _recall, (outputs.RECALL_LISTS,))
LAYOUT = Stage(
    "feature_layout_publish",
    _layout,
    (outputs.FEATURE_OFFSETS, outputs.CATEGORY_NUMBERING),
)
CUSTOMERS = Stage(
    "customer_features_publish", _customer_features, (outputs.CUSTOMER_FEATURES,)
)
BRANDS = Stage("brand_features_publish", _brand_features, (outputs.BRAND_FEATURES,))
TRAINING_SETS = Stage("training_sets_export", _training_sets)
MODEL = Stage("preference_model_train", _model)
RERANK = Stage("rerank_lists_publish", _rerank, (outputs.RERANK_LISTS,))

STAGES = (RECALL, LAYOUT, CUSTOMERS, BRANDS, TRAINING_SETS, MODEL, RERANK)
STAGE_NAMES = tuple(stage.name for stage in STAGES)


def _records(run: Warehouse) -> Location:
    """Return the stage record directory of the latest full rerun, or else the first attempt."""
    stages_dir = run.root / "stages"
    return stages_dir / max(stages_dir.names(), key=int, default="1")


def _stage_record_location(stage: Stage, run: Warehouse) -> Location:
    return _records(run) / f"{stage.name}.json"


def _record_start(run: Warehouse) -> int:
    starts = run.root / "starts"
    attempt = 1 + sum(name.endswith(".json") for name in starts.names())
    (starts / f"{attempt}.json").write_record(
        {"application": run.spark.sparkContext.applicationId}
    )
    return attempt


def _run_stage(
    stage: Stage, inputs: Inputs, run: Run, settings: BatchSettings, attempt: int
) -> None:
    inputs.spark.sparkContext.setJobDescription(stage.name)
    try:
        row_count = stage.run(inputs, run, settings)
        for table in stage.publishes:
            run.publish(table)
    except Exception as error:
        raise StageFailed(
            f"stage {stage.name} of {run.root} failed: {error}"
        ) from error
    record = {
        "stage": stage.name,
        "stage_no": STAGES.index(stage) + 1,
        "attempt": attempt,
        "row_count": row_count,
    }
    _stage_record_location(stage, run).write_record(record)
    log.info("%s: finished %s", run.root, record)


def run_daily_batch(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: str | date,
    stop_after: str | None = None,
    afresh: bool = False,
    settings: BatchSettings = BatchSettings(),
) -> None:
    """Run the date's pending stages, up to and including `stop_after` if given.

    The date identifies the run and does not filter inputs. A malformed date or an input schema
    mismatch fails the batch before anything is written. Set `afresh` to invalidate all completed
    stages and force a full rerun, for example after correcting an input.
    """
    run = warehouse.for_date(target_date)
    selected = (
        STAGES if stop_after is None else STAGES[: STAGE_NAMES.index(stop_after) + 1]
    )
    if settings.refreshed:
        selected = [stage for stage in selected if stage not in (CUSTOMERS, BRANDS)]
    inputs.require(*BATCH_INPUTS)
    pending = [
        stage
        for stage in selected
        if afresh or not _stage_record_location(stage, run).exists()
    ]
    if not pending:
        log.info("%s: nothing left to do", target_date)
        return
    attempt = _record_start(run)
    if afresh:
        (run.root / "stages" / str(attempt)).make_folder()

    def run_pending(*stages: Stage) -> None:
        to_run = [stage for stage in stages if stage in pending]
        tasks = (
            partial(_run_stage, stage, inputs, run, settings, attempt)
            for stage in to_run
        )
        run_in_parallel(inputs.spark, *tasks)

    def train_and_rerank() -> None:
        run_pending(LAYOUT)
        run_pending(CUSTOMERS, BRANDS)
        run_pending(TRAINING_SETS)
        run_pending(MODEL)
        run_pending(RERANK)

    # No other stage depends on the recall lists, so that stage can run in parallel.
    run_in_parallel(inputs.spark, train_and_rerank, partial(run_pending, RECALL))


def get_completed_stages(warehouse: Warehouse, target_date: str | date) -> DataFrame:
    """Return stage, stage_no, the successful `attempt` and row_count for each completed stage."""
    records_dir = _records(warehouse.for_date(target_date))
    schema = "stage string, stage_no int, attempt int, row_count bigint"
    return warehouse.spark.read.json(records_dir.path, schema)

"""Short-term recall jobs, based on a seven-day window of dwell time."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.functions.days import (
    WINDOW_DAYS,
    Days,
    format_dt,
    utc_midnight,
    parse_date,
    to_utc_date,
)
from brandloom.models.dwell import DwellModel, DwellSettings
from brandloom.models.dwell_training import fit_dwell_model
from brandloom.operators import dwell, evaluation
from brandloom.operators.dwell import Eligibility
from brandloom.operators.joins import look_up
from brandloom.operators.page_dwell import IDLE_SECONDS, measured_views
from brandloom.operators.partitions import get_partition_count
from brandloom.operators.recall import RECALL_LENGTH
from brandloom.session import run_in_parallel
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from brandloom.sources.scratch import materialize
from brandloom.sources.tables import Table, Warehouse

DWELL_INPUTS = ("shop_events", "products")
HOLDOUT_FOLDS = 5

_PAIRS_PER_WRITER = 1_000_000


def measure_page_dwell(
    inputs: Inputs, warehouse: Warehouse, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Overwrite and return measured_views. It has the event log's columns, with each view's dwell
    time in `dwell_sec`, so dwell recall can use it as a drop-in replacement for the log.
    """
    views = measured_views(*inputs.require(*DWELL_INPUTS), idle_seconds)
    null_cols = dict.fromkeys(("sect_b_cd", "amount", "referrer"), F.lit(None))
    events = views.withColumnRenamed("dwell", "dwell_sec").withColumns(null_cols)
    events_with_dt = events.withColumn("dt", format_dt(to_utc_date("event_ts")))
    return warehouse[outputs.MEASURED_VIEWS].overwrite(events_with_dt)


def dwell_pairs(inputs: Inputs, target_dates: Days) -> DataFrame:
    """Aggregate views and dwell per target date, customer and brand, before eligibility filters."""
    return dwell.aggregate_window_dwell(*inputs.require(*DWELL_INPUTS), target_dates)


@dataclass(frozen=True)
class DwellWindows:
    """The dwell `pairs` of one or more target dates, and their `brands` with eligibility."""

    pairs: DataFrame
    brands: DataFrame
    rule: Eligibility

    @classmethod
    def of(
        cls, inputs: Inputs, target_dates: Days, rule: Eligibility = Eligibility()
    ) -> DwellWindows:
        """Build the windows in one scan of the log; later steps use the much smaller pairs."""
        pairs = materialize(
            dwell.with_customer_brand_count(dwell_pairs(inputs, target_dates))
        )
        return cls(
            pairs, materialize(dwell.compute_brand_eligibility(pairs, rule)), rule
        )

    def on(self, target_date: str | date) -> DwellWindows:
        """Return the window for a single target date."""
        is_date = F.col("target_date") == parse_date(target_date)
        return DwellWindows(
            self.pairs.filter(is_date), self.brands.filter(is_date), self.rule
        )

    def eligible(self) -> DataFrame:
        """Return the pairs whose customer and brand both satisfy the eligibility rule."""
        return dwell.eligible_pairs(self.pairs, self.brands, self.rule)

    def model_input(self) -> DataFrame:
        """userid, brand and dwell of the eligible pairs, stored for repeated reading."""
        return materialize(self.eligible().select("userid", "brand", "dwell"))


def backfill_windows(
    inputs: Inputs,
    warehouse: Warehouse,
    target_dates: Days,
    rule: Eligibility = Eligibility(),
) -> DataFrame:
    """Overwrite these dates' dwell_windows partitions with eligible pairs, and return the table."""
    bounds = {
        "begin_dt": format_dt(F.date_sub("target_date", WINDOW_DAYS - 1)),
        "end_dt": format_dt(F.date_add("target_date", 1)),
    }
    windows = DwellWindows.of(inputs, target_dates, rule)
    num_partitions = get_partition_count(windows.pairs, _PAIRS_PER_WRITER)
    df = (
        windows.eligible()
        .repartitionByRange(num_partitions, "target_date", "userid")
        .withColumns(bounds)
    )
    table = warehouse[outputs.DWELL_WINDOWS]
    table.replace_partitions(
        df, map(date.isoformat, target_dates.dates()), rebalance=False
    )
    return table.read()


def _model_table(warehouse: Warehouse, target_date: str | date) -> Table:
    return warehouse.for_date(target_date)[outputs.DWELL_MODEL]


def save_model(
    model: DwellModel, pairs: DataFrame, warehouse: Warehouse, target_date: str | date
) -> DataFrame:
    """Save a model trained on `pairs` under its target date, and return its parameters."""
    table = _model_table(warehouse, target_date)
    parameters = table.overwrite(model.to_rows(pairs))
    table.write_report(settings=asdict(model.settings))
    return parameters


def load_model(warehouse: Warehouse, target_date: str | date) -> DwellModel:
    """Load the model saved for a target date, with its training settings."""
    table = _model_table(warehouse, target_date)
    return DwellModel.from_rows(
        table.read(), DwellSettings(**table.read_report()["settings"])
    )


def train_model(
    pairs: DataFrame,
    warehouse: Warehouse,
    target_date: str | date,
    settings: DwellSettings = DwellSettings(),
) -> DataFrame:
    """Train and save the model for a target date, and return its parameters."""
    return save_model(fit_dwell_model(pairs, settings), pairs, warehouse, target_date)


def publish_dwell_recall(
    inputs: Inputs,
    warehouse: Warehouse,
    target_date: str | date,
    rule: Eligibility = Eligibility(),
    settings: DwellSettings = DwellSettings(),
) -> DataFrame:
    """Train and save the date's model, and overwrite dwell_candidate_lists with each eligible
    customer's top brands. Returns these as userid, rnk, brand, score and visited.
    """
    pairs = DwellWindows.of(inputs, Days.only(target_date), rule).model_input()
    model = fit_dwell_model(pairs, settings)
    top_brands, _ = run_in_parallel(
        inputs.spark,
        lambda: materialize(
            dwell.hybrid_recall(pairs, model.best_unvisited(pairs, RECALL_LENGTH))
        ),
        lambda: save_model(model, pairs, warehouse, target_date),
    )
    warehouse[outputs.DWELL_CANDIDATE_LISTS].overwrite(
        dwell.to_candidate_lists(top_brands)
    )
    return top_brands


def recall_new_customers(
    window: DwellWindows, warehouse: Warehouse, model_date: str | date
) -> DataFrame:
    """Return the top brands for customers who are eligible in a single-date `window` but unknown
    to the model saved for `model_date`. Only that model's brands are ranked, without retraining.
    """
    model = load_model(warehouse, model_date)
    known_customers = (
        _model_table(warehouse, model_date).read().filter("kind = 'customer'")
    )
    new_customers = (
        window.eligible()
        .select("userid")
        .distinct()
        .join(known_customers.selectExpr("id AS userid"), "userid", "left_anti")
    )
    pairs = materialize(window.pairs.join(new_customers, "userid", "left_semi"))
    observed = look_up(pairs, model.brands.select("brand"), "brand", "left_semi")
    return dwell.hybrid_recall(observed, model.best_unvisited(pairs, RECALL_LENGTH))


def evaluate_on_holdout(
    pairs: DataFrame, warehouse: Warehouse, settings: DwellSettings = DwellSettings()
) -> DataFrame:
    """Train with a random 20% of pairs held out, predict all pairs, and overwrite dwell_holdout.

    The table's report has the RMSE of ln(1 + seconds) on the held-out pairs,
    for both the model and a baseline that predicts the mean.
    """
    fold = F.pmod(F.xxhash64(F.lit(settings.seed), "userid", "brand"), HOLDOUT_FOLDS)
    flagged_pairs = pairs.withColumn("held_out", fold == 0)
    train_pairs = flagged_pairs.filter("NOT held_out").drop("held_out")
    model = fit_dwell_model(train_pairs, settings)
    table = warehouse[outputs.DWELL_HOLDOUT]
    predictions = table.overwrite(model.predict(train_pairs, flagged_pairs))
    metrics = predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_pairs",
        "sqrt(avg(pow(log1p(dwell) - log1p(predicted), 2))) AS model_error",
        f"sqrt(avg(pow(log1p(dwell) - {model.mean}D, 2))) AS mean_error",
    )
    table.write_report(**metrics.first().asDict())
    return predictions


def backtest_dwell_recall(
    inputs: Inputs,
    target_date: str | date,
    rule: Eligibility = Eligibility(),
    settings: DwellSettings = DwellSettings(),
) -> DataFrame:
    """Evaluate a past date's recall lists against the brands that customers viewed afterwards.

    Returns one row per list length and `method`: unvisited brands are scored by the 'model', by
    the 'brand_mean', or not at all ('visited_only').
    """
    events, products = inputs.require(*DWELL_INPUTS)
    day = Days.only(target_date)
    future_events = events.filter(F.col("event_ts") >= utc_midnight(day.end))
    pairs, future_views = run_in_parallel(
        inputs.spark,
        lambda: DwellWindows.of(inputs, day, rule).model_input(),
        lambda: materialize(
            evaluation.get_brand_interactions(
                future_events, products, ["view"]
            ).distinct()
        ),
    )
    mean_baseline = dwell.top_unvisited_by_mean_dwell(pairs)
    unvisited_by_method = {
        "model": fit_dwell_model(pairs, settings).best_unvisited(pairs, RECALL_LENGTH),
        "brand_mean": mean_baseline,
        "visited_only": mean_baseline.filter("false"),
    }
    metrics = (
        evaluation.recall_backtest(
            dwell.hybrid_recall(pairs, unvisited), future_views
        ).select(F.lit(method).alias("method"), "*")
        for method, unvisited in unvisited_by_method.items()
    )
    return reduce(DataFrame.unionByName, metrics)

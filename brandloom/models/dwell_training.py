"""Dwell model training with alternating least squares (ALS).

Each sweep solves all customers with brands fixed, then all brands with customers fixed. If the
brands are few enough to broadcast, pairs are shuffled by customer once and each sweep is one
job over the cached shards. Otherwise, each sweep takes two joins and two aggregations.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.models.arrays import apply_matrix_udf, matrix_to_list_array, to_matrix
from brandloom.models.dwell import (
    DwellModel,
    DwellSettings,
    regression_sums,
    regression_terms,
    solve_brands,
    solve_customers,
)
from brandloom.models.shards import Block, Shards
from brandloom.operators.joins import look_up
from brandloom.sources.scratch import materialize, staged

# Maximum number of regression sum values, across all brands, that a single task may hold.
MAX_BROADCAST_VALUES = 2_000_000
PAIRS_PER_SHARD = 2_000_000

_MIN_SHARDS = 8
_ACCELERATED_SWEEPS = 30
_MIN_MEASURABLE_STEP = 1e-13

# Takes the sweep count and the last sweep's largest parameter change; returns True to stop.
StoppingCriterion = Callable[[int, float], bool]


def _init_model(pairs: DataFrame, settings: DwellSettings) -> tuple[DwellModel, int]:
    """Return the untrained model and brand count. Factors are seeded by hashing the brand code."""
    k, seed = settings.factors, int(settings.seed)
    factor_exprs = [
        f"pmod(xxhash64({seed}, {factor}, brand), 1001) / 1000 - 0.5D"
        for factor in range(k)
    ]
    brands = materialize(
        pairs.groupBy("brand")
        .agg(F.count("*").alias("n_pairs"), F.expr("sum(log1p(dwell)) AS total"))
        .withColumn(
            "state", F.expr(f"array({', '.join(['0D', *factor_exprs, *['0D'] * k])})")
        )
    )
    num_brands, mean = brands.selectExpr(
        "count(*)", "zeroifnull(sum(total) / sum(n_pairs))"
    ).first()
    return DwellModel(mean, brands.drop("total"), settings), num_brands


def _to_block(
    batches: Iterator[pa.RecordBatch], codes: pa.Array, mean: float
) -> Iterator[Block]:
    batches = list(batches)
    if batches:
        pairs = pa.concat_batches(batches)
        customer_idx = pairs["userid"].dictionary_encode().indices.to_numpy()
        brand_idx = pc.index_in(pairs["brand"], codes).to_numpy()
        yield customer_idx, brand_idx, np.log1p(pairs["dwell"].to_numpy()) - mean


def _compute_brand_sums(
    blocks: list[Block], states: np.ndarray, settings: DwellSettings
) -> np.ndarray:
    """Solve one shard's customers and return their partial regression sums per brand."""
    [(customer_idx, brand_idx, targets)] = blocks

    def sum_by_group(
        group_idx: np.ndarray, fixed_states: np.ndarray, min_length: int
    ) -> np.ndarray:
        terms = regression_terms(np.ones(len(targets)), targets, fixed_states)
        return np.column_stack(
            [np.bincount(group_idx, term, min_length) for term in terms]
        )

    customer_states = solve_customers(
        sum_by_group(customer_idx, states.T.take(brand_idx, axis=1), 0), settings
    )
    return sum_by_group(
        brand_idx, customer_states.T.take(customer_idx, axis=1), len(states)
    )


def _extrapolate(
    input_history: list[np.ndarray], output_history: list[np.ndarray]
) -> np.ndarray:
    """Apply Anderson acceleration: combine all previous sweeps to minimize the residual."""
    outputs = np.reshape(output_history, (len(output_history), -1))
    residuals = outputs - np.reshape(input_history, outputs.shape)
    weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1], rcond=None)[
        0
    ]
    return (outputs[-1] - weights @ np.diff(outputs, axis=0)).reshape(
        output_history[-1].shape
    )


def _fit_in_shards(
    pairs: DataFrame, start: DwellModel, is_done: StoppingCriterion
) -> DataFrame:
    """Fit brand states on pairs sharded by customer.

    Skew is bounded: each customer has at most one pair per brand, and there are few brands.
    """
    brands = start.brands.toArrow()
    settings = start.settings
    to_block = partial(
        _to_block, codes=brands["brand"].combine_chunks(), mean=start.mean
    )
    num_shards = max(
        math.ceil(pc.sum(brands["n_pairs"]).as_py() / PAIRS_PER_SHARD), _MIN_SHARDS
    )
    states = to_matrix(brands["state"])
    input_history = []
    output_history = []
    with Shards(pairs, "userid", num_shards, to_block) as shards:
        for sweep in count(1):
            sums = shards.total(
                partial(_compute_brand_sums, states=states, settings=settings)
            )
            prev_states, states = states, solve_brands(sums, states, settings)
            if is_done(sweep, np.abs(states - prev_states).max()):
                break
            # Without factors the problem is linear, so extrapolation eliminates most sweeps.
            if settings.factors == 0 and sweep <= _ACCELERATED_SWEEPS:
                input_history.append(prev_states)
                output_history.append(states)
                states = _extrapolate(input_history, output_history)
    fitted_brands = brands.drop_columns("state").append_column(
        "state", matrix_to_list_array(states)
    )
    return pairs.sparkSession.createDataFrame(fitted_brands)


def _fit_by_joins(
    pairs: DataFrame, start: DwellModel, is_done: StoppingCriterion
) -> DataFrame:
    brands = start.brands
    mean = start.mean
    settings = start.settings
    solve = partial(solve_brands, settings=settings)
    step_expr = "array_max(zip_with(state, solved, (a, b) -> abs(a - b)))"
    with ExitStack() as stack:
        for sweep in count(1):
            solved_customers = DwellModel(mean, brands, settings).customers(pairs)
            # Delete the previous sweep's staged brands as soon as this sweep's are written.
            with stack.pop_all(), staged(
                solved_customers.select("userid", "state")
            ) as customers:
                solved_brands = (
                    look_up(pairs, customers, "userid")
                    .groupBy("brand")
                    .agg(regression_sums(mean, settings.factors))
                    .join(brands, "brand")
                    .withColumn("solved", apply_matrix_udf(solve, "sums", "state"))
                    .selectExpr(
                        "brand", "n_pairs", "solved AS state", f"{step_expr} AS step"
                    )
                )
                brands = stack.enter_context(staged(solved_brands))
            if is_done(sweep, brands.agg(F.max("step")).first()[0]):
                return materialize(brands.drop("step"))


def _fit(
    pairs: DataFrame,
    start: DwellModel,
    num_brands: int,
    is_done: StoppingCriterion,
    max_shared_numbers: int,
) -> DwellModel:
    if num_brands == 0:
        return start
    values_per_brand = (start.settings.factors + 2) ** 2
    fit = (
        _fit_in_shards
        if num_brands * values_per_brand <= max_shared_numbers
        else _fit_by_joins
    )
    fitted_brands = fit(pairs.select("userid", "brand", "dwell"), start, is_done)
    return DwellModel(start.mean, fitted_brands, start.settings)


def fit_dwell_model(
    pairs: DataFrame,
    settings: DwellSettings = DwellSettings(),
    max_shared_numbers: int = MAX_BROADCAST_VALUES,
) -> DwellModel:
    """Fit the model on distinct (userid, brand) pairs and their dwell times."""
    start, num_brands = _init_model(pairs, settings)
    return _fit(
        pairs,
        start,
        num_brands,
        lambda sweep, _: sweep >= settings.sweeps,
        max_shared_numbers,
    )


def fit_biases(
    pairs: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-9,
    max_shared_numbers: int = MAX_BROADCAST_VALUES,
) -> DwellModel:
    """Fit a bias-only model, iterating until every bias is within `tolerance` of its optimum."""
    start, num_brands = _init_model(
        pairs, DwellSettings(factors=0, bias_penalty=penalty)
    )
    # Each sweep scales the maximum error by at most num_brands / (num_brands + penalty), so the
    # size of the last step bounds the remaining error.
    step_threshold = max(tolerance * penalty / max(num_brands, 1), _MIN_MEASURABLE_STEP)
    return _fit(
        pairs,
        start,
        num_brands,
        lambda _, step: step <= step_threshold,
        max_shared_numbers,
    )

"""The dwell model: SVD++ (Koren, 2008) on ln(1 + seconds).

prediction = mean + customer bias + brand bias + q . x,  where  x = p + sum(y) / sqrt(n)

q are the brand factors, p the customer factors, and y the implicit factors of the n brands the
customer visited. With brand parameters fixed, each customer's parameters are solved by a small
ridge regression on their own dwell times. The model therefore stores only the global mean and
brand parameters, and customers unseen in training are folded in like any other.

Customers and brands each store their parameters in a single array, `state`:
[bias, q, y] for a brand and [bias, x, p / sqrt(n)] for a customer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandloom.models.arrays import flatten_list_array, apply_matrix_udf, to_matrix
from brandloom.models.best_brands import BRANDS_PER_TASK, best_brands, dot_products
from brandloom.operators.joins import look_up

# Log-scale predictions are clipped between 0 and the log of the largest possible dwell time.
_MAX_LOG_DWELL = 43.0


@dataclass(frozen=True)
class DwellSettings:
    """Model size and L2 penalties. Brand factors are regularized by `brand_penalty` plus
    `brand_penalty_per_pair` per visitor, so that popular brands don't overfit.
    """

    factors: int = 4
    sweeps: int = 8
    bias_penalty: float = 4.0
    customer_penalty: float = 10.0
    brand_penalty: float = 1.0
    brand_penalty_per_pair: float = 0.08
    implicit_penalty: float = 50.0
    seed: int = 20


def regression_terms(bias_input, target, fixed_state: Sequence) -> Iterator:
    """Yield each pair's contribution to one side's ridge regression, with the other side fixed.

    The terms are the upper triangle of the Gram matrix, the right-hand side, and the last
    segment of `fixed_state`. Arguments may be numpy arrays or Spark columns.
    """
    factors = len(fixed_state) // 2
    inputs = [bias_input, *fixed_state[1 : 1 + factors]]
    residual = target - fixed_state[0]
    yield from (a * b for a, b in combinations_with_replacement(inputs, 2))
    yield from (a * residual for a in inputs)
    yield from fixed_state[1 + factors :]


def regression_sums(mean: float, factors: int) -> Column:
    """Aggregate `regression_terms` over pairs with `dwell` and the fixed side's `state`."""
    fixed_state = [F.expr(f"state[{i}]") for i in range(1 + 2 * factors)]
    terms = regression_terms(
        F.expr("double(state IS NOT NULL)"), F.log1p("dwell") - mean, fixed_state
    )
    return F.array(*(F.zeroifnull(F.sum(term)) for term in terms)).alias("sums")


def _solve_ridge(
    sums: np.ndarray, settings: DwellSettings, penalty, prior
) -> np.ndarray:
    """Solve each row of `sums` for bias and factors, shrinking factors toward `prior` by `penalty`."""
    size = 1 + settings.factors
    rows, columns = np.triu_indices(size)
    gram = np.empty((len(sums), size, size))
    gram[:, rows, columns] = gram[:, columns, rows] = sums[:, : len(rows)]
    gram[:, 0, 0] += settings.bias_penalty
    gram[:, np.arange(1, size), np.arange(1, size)] += penalty
    rhs = sums[:, len(rows) : len(rows) + size].copy()
    rhs[:, 1:] += penalty * prior
    return np.linalg.solve(gram, rhs[..., None])[..., 0]


def solve_customers(sums: np.ndarray, settings: DwellSettings) -> np.ndarray:
    """Solve for the optimal customer states from their regression sums."""
    sqrt_n = np.sqrt(np.maximum(sums[:, :1], 1))
    implicit_term = sums[:, sums.shape[1] - settings.factors :] / sqrt_n
    solution = _solve_ridge(sums, settings, settings.customer_penalty, implicit_term)
    return np.hstack([solution, (solution[:, 1:] - implicit_term) / sqrt_n])


def solve_brands(
    sums: np.ndarray, states: np.ndarray, settings: DwellSettings
) -> np.ndarray:
    """Return updated brand states. Bias and factors are solved exactly. Implicit factors are
    coupled through shared visitors, so they take a step small enough never to increase the loss.
    """
    visitor_counts = sums[:, :1]
    residual_sums = sums[:, sums.shape[1] - settings.factors :]
    penalty = settings.brand_penalty + settings.brand_penalty_per_pair * visitor_counts
    shrinkage = settings.implicit_penalty / settings.customer_penalty
    implicit = (visitor_counts * states[:, 1 + settings.factors :] + residual_sums) / (
        visitor_counts + shrinkage
    )
    return np.hstack([_solve_ridge(sums, settings, penalty, 0.0), implicit])


def _make_unvisited_scorer(brands: pa.Table, mean: float, factors: int):
    brand_states = np.ascontiguousarray(to_matrix(brands["state"]).T)
    brand_codes = brands["brand"].combine_chunks()

    def score_batch(customers: pa.RecordBatch) -> np.ndarray:
        customer_states = to_matrix(customers["state"])
        log_dwell = dot_products(
            customer_states[:, 1 : 1 + factors], brand_states[1 : 1 + factors]
        )
        log_dwell += np.add.outer(mean + customer_states[:, 0], brand_states[0])
        seconds = np.expm1(np.clip(log_dwell, 0, _MAX_LOG_DWELL))
        rows, visited = flatten_list_array(customers["visited"])
        columns = pc.index_in(visited, brand_codes).fill_null(-1).to_numpy()
        seconds[rows[columns >= 0], columns[columns >= 0]] = -np.inf
        return seconds

    return score_batch


@dataclass(frozen=True)
class DwellModel:
    """`brands` has brand, n_pairs and state. Below, `pairs` are userid, brand and dwell."""

    mean: float
    brands: DataFrame
    settings: DwellSettings

    @classmethod
    def from_rows(cls, df: DataFrame, settings: DwellSettings) -> DwellModel:
        """Load a model from the output of `to_rows`."""
        brands = df.filter("kind = 'brand'").selectExpr(
            "id AS brand",
            "n_pairs",
            "concat(array(bias), factors, implicit_factors) AS state",
        )
        return cls(df.filter("kind = 'global'").collect()[0].bias, brands, settings)

    def to_rows(self, pairs: DataFrame) -> DataFrame:
        """Export all parameters for the training pairs: one row per kind (global, customer, brand)
        and id, with n_pairs, target_scale, bias, factors and implicit_factors.
        """
        k = self.settings.factors
        empty_array = "CAST(array() AS ARRAY<DOUBLE>)"
        factors_slice = f"slice(state, 2, {k})"
        tail_slice = f"slice(state, {2 + k}, {k})"
        customer_factors = f"transform({tail_slice}, part -> part * sqrt(n_pairs))"
        global_params = self.brands.selectExpr(
            "'global'",
            "''",
            "zeroifnull(sum(n_pairs))",
            "'log'",
            f"{self.mean}D",
            empty_array,
            empty_array,
        )
        customer_params = self.customers(pairs).selectExpr(
            "'customer'",
            "userid",
            "n_pairs",
            "'log'",
            "state[0]",
            customer_factors,
            empty_array,
        )
        brand_params = self.brands.selectExpr(
            "'brand'",
            "brand",
            "n_pairs",
            "'log'",
            "state[0]",
            factors_slice,
            tail_slice,
        )
        columns = (
            "kind",
            "id",
            "n_pairs",
            "target_scale",
            "bias",
            "factors",
            "implicit_factors",
        )
        return global_params.toDF(*columns).union(customer_params).union(brand_params)

    def customers(self, pairs: DataFrame) -> DataFrame:
        """Return userid, n_pairs, state and `visited` brands, ignoring brands not in the model."""
        sums = (
            look_up(pairs, self.brands.select("brand", "state"), "brand", "left")
            .groupBy("userid")
            .agg(
                F.count("state").alias("n_pairs"),
                F.expr("collect_list(if(state IS NULL, NULL, brand)) AS visited"),
                regression_sums(self.mean, self.settings.factors),
            )
        )
        solve = partial(solve_customers, settings=self.settings)
        return sums.withColumn("state", apply_matrix_udf(solve, "sums")).drop("sums")

    def predict(self, pairs: DataFrame, query_pairs: DataFrame) -> DataFrame:
        """Add `predicted` seconds to `wanted` (userid, brand), knowing the dwell times of `pairs`.

        An unknown customer or brand is taken to be average.
        """
        k = self.settings.factors
        dot_expr = " + ".join(
            ["0D", *(f"own[{i}] * other[{i}]" for i in range(1, k + 1))]
        )
        log_dwell_expr = f"{self.mean}D + zeroifnull(own[0]) + zeroifnull(other[0]) + zeroifnull({dot_expr})"
        seconds_expr = (
            f"expm1(least(greatest({log_dwell_expr}, 0D), {_MAX_LOG_DWELL}D))"
        )
        customers = self.customers(pairs).selectExpr("userid", "state AS own")
        return (
            look_up(
                query_pairs,
                self.brands.selectExpr("brand", "state AS other"),
                "brand",
                "left",
            )
            .join(customers, "userid", "left")
            .selectExpr(*query_pairs.columns, f"{seconds_expr} AS predicted")
        )

    def best_unvisited(
        self, pairs: DataFrame, k: int, brands_per_task: int = BRANDS_PER_TASK
    ) -> DataFrame:
        """Return the top `k` unvisited brands by predicted dwell for each customer in `pairs`."""
        customers = self.customers(pairs).select("userid", "state", "visited")
        scorer = partial(
            _make_unvisited_scorer, mean=self.mean, factors=self.settings.factors
        )
        return best_brands(
            customers, self.brands.drop("n_pairs"), scorer, k, brands_per_task
        )

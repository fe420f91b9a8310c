"""Validate the dwell model against closed-form solutions and its stored parameters."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brandloom.functions.days import Days
from brandloom.models.dwell import DwellSettings
from brandloom.models.dwell_training import fit_biases, fit_dwell_model
from brandloom.plans import dwell as jobs
from brandloom.queries import dwell
from brandloom.queries.loads import BRANDED_EVENTS_SQL
from brandloom.sources import outputs
from brandloom.sources.inputs import Inputs
from tests.helpers import (
    to_multiset,
    top_k_brands,
    create_df,
    group_rows,
    run_queries,
    run_sql,
)

PAIRS_SCHEMA = "userid string, brand string, dwell long"


def query_dwell_times(statement: str, data_dir: str) -> dict[str, dict[str, int]]:
    times = defaultdict(dict)
    for row in run_sql(statement, data_dir):
        times[row["userid"]][row["brand"]] = row["dwell"]
    return dict(times)


def predict_log_dwell(
    parameters: list, times: dict, with_factors: bool = True
) -> dict[str, dict]:
    """Predict ln(1 + seconds) for every customer-brand pair using the SVD++ formula."""
    by_kind = group_rows(parameters, "kind")
    brands = {row.id: row for row in by_kind["brand"]}
    preds = {}
    for customer in by_kind["customer"]:
        implicit = np.sum(
            [brands[brand].implicit_factors for brand in times[customer.id]], axis=0
        )
        embedding = with_factors * (
            customer.factors + implicit / math.sqrt(customer.n_pairs)
        )
        offset = by_kind["global"][0].bias + customer.bias
        preds[customer.id] = {
            b.id: offset + b.bias + embedding @ b.factors for b in brands.values()
        }
    return preds


def top_ten_candidates(
    log_predictions: dict[str, dict], times: dict[str, dict]
) -> list[tuple]:
    rows = []
    for userid, preds in log_predictions.items():
        observed = times[userid]
        scores = {
            b: float(observed.get(b, math.expm1(max(pred, 0))))
            for b, pred in preds.items()
        }
        ranked = enumerate(top_k_brands(scores, 10), 1)
        rows += [
            (userid, rnk, brand, score, brand in observed)
            for rnk, (brand, score) in ranked
        ]
    return rows


def assert_same_lists(actual: list, expected: list) -> None:
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(sorted(actual), sorted(expected)):
        assert tuple(actual_row) == pytest.approx(expected_row)


@pytest.fixture(scope="module")
def results(spark, odd_dir) -> dict:
    return run_queries(
        spark,
        odd_dir,
        dwell.dwell_bias_fit,
        dwell.dwell_model_train,
        dwell.dwell_recall_publish,
        dwell.dwell_recall_new_customers,
        dwell.dwell_recall_backtest,
    )


@pytest.fixture(scope="module")
def times(odd_dir) -> dict[str, dict[str, int]]:
    return query_dwell_times(dwell.ELIGIBLE_PAIRS_SQL, odd_dir)


@pytest.fixture(scope="module")
def pairs(spark, times):
    return create_df(
        spark,
        PAIRS_SCHEMA,
        [(c, b, t) for c, by_brand in times.items() for b, t in by_brand.items()],
    )


@pytest.fixture(scope="module")
def sample_pairs(spark, sample_dir):
    inputs = Inputs.from_folder(spark, sample_dir)
    return jobs.DwellWindows.of(inputs, Days.only("2024-03-14")).model_input()


def solve_exact_biases(rows: list[tuple]) -> dict[tuple[str, str], float]:
    """Solve for the biases by closed-form ridge regression and add the global mean to each."""
    keys = sorted(
        {("customer", row[0]) for row in rows} | {("brand", row[1]) for row in rows}
    )
    key_pairs = [
        (("customer", customer), ("brand", brand)) for customer, brand, _ in rows
    ]
    design = np.array(
        [[key in key_pair for key in keys] for key_pair in key_pairs], int
    )
    y = np.log1p([row[2] for row in rows])
    gram = design.T @ design + 10 * np.eye(len(keys))
    return dict(zip(keys, y.mean() + np.linalg.solve(gram, design.T @ (y - y.mean()))))


def test_biases_match_closed_form_solution(results, pairs):
    actual = {(row.kind, row.id): row.level for row in results[dwell.dwell_bias_fit]}
    assert actual == pytest.approx(solve_exact_biases(pairs.collect()), abs=1e-8)


def test_biases_converge_on_weakly_connected_clusters(spark):
    rows = [
        (
            f"c{group}-{customer}",
            f"{group}-{brand}",
            3 + 500 * group + customer * brand % 17,
        )
        for group in range(2)
        for customer in range(60)
        for brand in range(25)
    ] + [("c0-0", "1-0", 40)]
    pairs_df = create_df(spark, PAIRS_SCHEMA, rows)
    model = fit_biases(pairs_df)
    parameters = model.to_rows(pairs_df).where("kind != 'global'").collect()
    actual = {(row.kind, row.id): model.mean + row.bias for row in parameters}
    assert actual == pytest.approx(solve_exact_biases(rows), abs=1e-8)


def test_join_based_training_matches_sharded_training(pairs):
    settings = DwellSettings(factors=2, sweeps=2)
    sharded_model = fit_dwell_model(pairs, settings)
    join_model = fit_dwell_model(pairs, settings, max_shared_numbers=0)
    assert to_multiset(join_model.to_rows(pairs)) == to_multiset(
        sharded_model.to_rows(pairs)
    )
    actual = join_model.best_unvisited(pairs, 3, brands_per_task=4).collect()
    assert_same_lists(
        actual, list(map(tuple, sharded_model.best_unvisited(pairs, 3).collect()))
    )


def test_lists_rank_observed_and_predicted_dwell_together(results, times):
    preds = predict_log_dwell(results[dwell.dwell_model_train], times)
    assert preds.keys() == times.keys()
    assert_same_lists(
        results[dwell.dwell_recall_publish], top_ten_candidates(preds, times)
    )


def test_new_customer_fold_in_uses_fixed_brand_parameters(
    spark, odd_dir, results, times
):
    params = group_rows(
        dwell.dwell_model_train(spark, odd_dir, "2024-03-13").collect(), "kind"
    )
    brands = {row.id: row for row in params["brand"]}
    mean = params["global"][0].bias
    weekly = query_dwell_times(dwell.WEEKLY_DWELL_SQL, odd_dir)
    settings = DwellSettings()
    penalty = np.diag(
        [settings.bias_penalty, *[settings.customer_penalty] * settings.factors]
    )
    preds = {}
    for userid in times.keys() - {row.id for row in params["customer"]}:
        seen = [brands[brand] for brand in weekly[userid] if brand in brands]
        design = np.array([[1, *brand.factors] for brand in seen])
        residuals = [
            math.log1p(weekly[userid][brand.id]) - mean - brand.bias for brand in seen
        ]
        prior = np.sum([[0, *brand.implicit_factors] for brand in seen], 0) / math.sqrt(
            len(seen)
        )
        coef = np.linalg.solve(
            design.T @ design + penalty, design.T @ residuals + penalty @ prior
        )
        preds[userid] = {
            b.id: mean + b.bias + coef @ [1, *b.factors] for b in brands.values()
        }
    assert "newcomer" in preds
    assert_same_lists(
        results[dwell.dwell_recall_new_customers], top_ten_candidates(preds, weekly)
    )


def test_backtest_metrics_match_published_lists(spark, odd_dir, results):
    views_sql = (
        f"FROM ({BRANDED_EVENTS_SQL}) WHERE event_type = 'view' AND day > '2024-03-08'"
    )
    future_views = group_rows(
        run_sql(f"SELECT DISTINCT pcid, brd_id {views_sql}", odd_dir), "pcid"
    )
    lists = group_rows(
        dwell.dwell_recall_publish(spark, odd_dir, "2024-03-08").collect(), "userid"
    )
    metrics = group_rows(results[dwell.dwell_recall_backtest], "method")
    assert {method: len(rows) for method, rows in metrics.items()} == dict.fromkeys(
        ("model", "brand_mean", "visited_only"), 10
    )
    for row in metrics["model"]:
        recalls = []
        for userid in lists.keys() & future_views.keys():
            top_k = {entry.brand for entry in lists[userid] if entry.rnk <= row.k}
            recalls.append(
                np.mean([view["brd_id"] in top_k for view in future_views[userid]])
            )
        assert (row.customers, row.hit_customers) == (
            len(recalls),
            np.count_nonzero(recalls),
        )
        assert row.mean_recall == pytest.approx(np.mean(recalls))


def test_biases_and_factors_each_reduce_training_error(
    sample_pairs, sample_dir, warehouse
):
    parameters = jobs.train_model(sample_pairs, warehouse, "2024-03-14").collect()
    times = query_dwell_times(dwell.ELIGIBLE_PAIRS_SQL, sample_dir)
    rows = sample_pairs.collect()
    log_dwell = np.log1p([row.dwell for row in rows])

    def compute_mse(with_factors: bool) -> float:
        preds = predict_log_dwell(parameters, times, with_factors)
        return np.mean(
            (log_dwell - [preds[row.userid][row.brand] for row in rows]) ** 2
        )

    assert compute_mse(True) < compute_mse(False) < log_dwell.var()


def test_predicts_holdout_dwell_without_leakage(sample_pairs, warehouse):
    preds_df = jobs.evaluate_on_holdout(sample_pairs, warehouse)
    preds_pdf = pd.DataFrame(preds_df.collect(), columns=preds_df.columns)
    holdout_pdf = preds_pdf[preds_pdf.held_out]
    assert preds_pdf.held_out.mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(len(preds_pdf))
    )
    assert (preds_pdf.predicted >= 0).all()
    assert holdout_pdf.predicted.rank().corr(holdout_pdf.dwell.rank()) >= 0.1
    report = warehouse[outputs.DWELL_HOLDOUT].read_report()
    assert report["model_error"] < report["mean_error"]

    perturbed_df = preds_df.select(
        "userid", "brand", F.expr("if(held_out, 9999, dwell) AS dwell")
    )
    rerun_df = jobs.evaluate_on_holdout(perturbed_df, warehouse.subfolder("again"))
    assert_same_lists(
        rerun_df.drop("dwell").collect(),
        list(map(tuple, preds_df.drop("dwell").collect())),
    )


def test_join_based_bias_fit_matches_default_without_leaking_checkpoints(spark):
    rows = [(f"c{n % 4}", str(n % 3), 10 + 7 * n * n) for n in range(11)]
    pairs_df = create_df(spark, "userid string, brand string, dwell long", rows)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def fit(**options) -> tuple[list, int]:
        existing = set(checkpoint_dir.iterdir())
        df = fit_biases(pairs_df, penalty=50, tolerance=1e-7, **options).brands.orderBy(
            "brand"
        )
        return [row.state for row in df.collect()], len(
            set(checkpoint_dir.iterdir()) - existing
        )

    (expected, default_checkpoints), (actual, join_checkpoints) = fit(), fit(
        max_shared_numbers=0
    )
    assert np.abs(expected).max() > 1e-3 and np.allclose(
        actual, expected, rtol=0, atol=2e-7
    )
    assert join_checkpoints <= default_checkpoints + 1

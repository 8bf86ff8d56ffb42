"""Tests for model blending and backtesting."""

import json
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from curbtime.models.backtest import monthly_backtest
from curbtime.models.blending import convex_weights
from curbtime.models.duration_model import DurationModel
from curbtime.models.examples import labelled_examples
from curbtime.models.settings import BoostingSettings
from curbtime.operators.features import MODEL_FEATURES
from curbtime.operators.sampling import THREE_WAY_SHARES, with_split
from curbtime.queries import training
from curbtime.schema import DURATION, LABEL, PICKUP_TIME
from curbtime.sources.tables import load
from tests.rows import trip, make_trip_table


def _perturb_split_durations(df, split: str):
    """Change the valid trip durations in one split, keeping them within the valid range."""
    should_perturb = (F.col("split") == split) & F.col(DURATION).between(60, 10_800)
    perturbed_duration = F.when(should_perturb, 10_860 - F.col(DURATION)).otherwise(
        F.col(DURATION)
    )
    return df.withColumn(DURATION, perturbed_duration).drop("split")


@pytest.mark.parametrize("scales", [(1, 1, 1), (1, 1e6, 1), (3, 1, 2, 1), (1,)])
@pytest.mark.parametrize("shared", [0, 5])
def test_blend_weights_are_optimal(scales, shared):
    rng = np.random.default_rng(3)
    errors = rng.normal(size=(200, len(scales))) + shared * rng.normal(size=(200, 1))
    gram = (errors * scales).T @ (errors * scales)
    weights = convex_weights(gram)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (gram @ weights >= (weights @ gram @ weights) * (1 - 1e-6)).all()


def test_blend_weights_match_known_values():
    assert convex_weights(np.outer([3, -1], [3, -1])) == pytest.approx([0.25, 0.75])
    assert convex_weights(np.outer([3, 1], [3, 1])).tolist() == [0, 1]
    assert convex_weights(np.ones((3, 3))).tolist() == [1, 0, 0]


def test_backtest_matches_separate_monthly_fits(spark, awkward_dir):
    trips_df = load(spark, awkward_dir, "trips")
    examples_pdf = (
        labelled_examples(trips_df, keep=[F.col(PICKUP_TIME)]).toArrow().to_pandas()
    )
    months = (
        examples_pdf[PICKUP_TIME].dt.to_period("M").dt.start_time.dt.date.to_numpy()
    )
    x = examples_pdf[list(MODEL_FEATURES)].fillna(0).to_numpy(float)
    y = examples_pdf[LABEL].to_numpy()
    report = training.monthly_retrain_backtest(spark, awkward_dir).collect()
    assert len(report) == len(set(months)) * (len(set(months)) - 1) // 2 > 0
    for trained_through, test_month, *metrics in report:
        train_mask = months <= trained_through
        test_mask = months == test_month
        centered = x - x[train_mask].mean(axis=0)
        gram = centered[train_mask].T @ centered[train_mask] + np.eye(
            len(MODEL_FEATURES)
        )
        weights = np.linalg.solve(
            gram, centered[train_mask].T @ (y[train_mask] - y[train_mask].mean())
        )
        error = centered[test_mask] @ weights + y[train_mask].mean() - y[test_mask]
        scores = [error.mean(), np.sqrt((error**2).mean()), np.abs(error).mean()]
        assert metrics == pytest.approx(
            [train_mask.sum(), test_mask.sum(), *scores], abs=1e-7
        )


@pytest.mark.parametrize("name", ["ridge", "gradient_boosting"])
def test_backtest_matches_known_values(spark, name):
    pickup_times = [
        datetime(2015, 12, 31, 23, 59),
        datetime(2016, 1, 1),
        datetime(2016, 12, 1),
    ]
    rows = [
        trip(str(i), pickup_datetime=pickup_time, trip_duration=100 * 2**i - 1)
        for i, pickup_time in enumerate(pickup_times)
    ]
    settings = BoostingSettings(2, 1, row_share=1.0) if name != "ridge" else None
    model = DurationModel(name, settings)
    log_step = np.log(2)
    report = sorted(
        monthly_backtest(make_trip_table(spark, *rows, rows[0]), model).collect()
    )
    assert [row[:4] for row in report] == [
        (date(2015, 12, 1), date(2016, 1, 1), 1, 1),
        (date(2015, 12, 1), date(2016, 12, 1), 1, 1),
        (date(2016, 1, 1), date(2016, 12, 1), 2, 1),
    ]
    assert report[1][4:] == pytest.approx((-2 * log_step, 2 * log_step, 2 * log_step))
    for insufficient_rows in ([], rows[:1]):
        assert (
            monthly_backtest(
                make_trip_table(spark, *insufficient_rows), model
            ).collect()
            == []
        )

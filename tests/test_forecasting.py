"""Forecasting: history and split against reference SQL, models on known series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from costscope.plans import forecasting as q
from tests.compare import assert_matches_sql
from tests.conftest import duck_views


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", [(q.forecast_history, q.FORECAST_HISTORY_SQL),
                                       (q.holdout_split, q.HOLDOUT_SPLIT_SQL)],
                         ids=["forecast_history", "holdout_split"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, source), duck_views(source), sql)


def _history(spark, n, project="p1"):
    start = dt.date(2025, 11, 1)
    rows = [(project, start + dt.timedelta(days=i), 100.0 + i + (i % 7)) for i in range(n)]
    return spark.createDataFrame(rows, "project_id string, ds date, y double")


def test_models_run_on_tables(spark, sf_small):
    hist = q.forecast_history(spark, sf_small)
    projects = hist.select("project_id").distinct().count()
    assert q.ensemble_forecast(spark, sf_small).count() == 7 * projects
    assert q.stationarity_test(spark, sf_small).count() == projects
    assert q.backtest_forecasts(spark, sf_small).count() == 3 * q.holdout_split(spark, sf_small).select(
        "project_id").distinct().count()


def _conditional_estimate(w: np.ndarray) -> tuple[float, float]:
    """ARMA(1,1) coefficients with the least squares given the first value."""
    grid = np.arange(-0.98, 0.981, 0.02)
    phi, theta = (axis.ravel() for axis in np.meshgrid(grid, grid))
    miss = squares = np.zeros_like(phi)
    for before, value in zip(w - w.mean(), (w - w.mean())[1:]):
        miss = value - phi * before - theta * miss
        squares = squares + miss ** 2
    return phi[squares.argmin()], theta[squares.argmin()]

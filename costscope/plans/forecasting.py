"""Named forecasting queries over daily project costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costscope.operators import forecasting
from costscope.plans.common import DEFAULT_AS_OF, cost_basis, cost_ctes, date_minus, sql_with


def forecast_history(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Last-60-day daily cost series of projects with at least 14 days."""
    return forecasting.forecast_history(cost_basis(spark, source_dir).project_costs, as_of)


HISTORY_CTE = ("history", f"""
SELECT project_id, ds, y FROM (
  SELECT project_id, usage_date AS ds, CAST(sum(total_cost) AS DOUBLE) AS y,
         count(*) OVER (PARTITION BY project_id) AS n
  FROM project_costs WHERE usage_date >= DATE '{date_minus(DEFAULT_AS_OF, 60)}'
  GROUP BY project_id, usage_date HAVING sum(total_cost) IS NOT NULL) d
WHERE n >= 14
""")

FORECAST_HISTORY_SQL = sql_with("SELECT * FROM history", *cost_ctes(), HISTORY_CTE)


def holdout_split(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Chronological 80/20 split of each project's forecast history."""
    return forecasting.holdout_split(forecast_history(spark, source_dir, as_of))


HOLDOUT_SPLIT_SQL = sql_with("""
SELECT project_id, ds, y, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS part
FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY ds) AS rn,
             count(*) OVER (PARTITION BY project_id) AS n FROM history) h
WHERE n - floor(0.8 * n) >= 7
""", *cost_ctes(), HISTORY_CTE)


def seasonal_trend_forecast(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seven daily trend-plus-season forecasts per project with 95% bounds."""
    return forecasting.seasonal_trend_forecast(forecast_history(spark, source_dir, as_of))


def stationarity_test(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Differencing order per project from an augmented Dickey-Fuller test."""
    return forecasting.stationarity_test(forecast_history(spark, source_dir, as_of))


def arima_forecast(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seven daily ARIMA(1,d,1) forecasts per project."""
    return forecasting.arima_forecast(forecast_history(spark, source_dir, as_of))


def ensemble_forecast(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean of both models' forecasts and bounds per project and date."""
    history = forecast_history(spark, source_dir, as_of)
    return forecasting.ensemble_of_models(forecasting.model_forecasts(history))


def backtest_forecasts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Holdout MAE, RMSE and MAPE per project for both models and the ensemble."""
    return forecasting.backtest_forecasts(holdout_split(spark, source_dir, as_of))

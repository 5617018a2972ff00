"""Weekly models: revenue (hold-out back-test and four weeks ahead) and units per category."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.models import demand as dm
from cartwheel.models.metrics import regression_report
from cartwheel.plans import common, fitted
from cartwheel.plans.sales import TIME_BOUNDARY, forecast_ahead_features, weekly_sales
from cartwheel.operators.sampling import split_by_time
from cartwheel.operators.stock import CATEGORY, UNIT_FEATURES, category_units, unit_features
from cartwheel.sources.tables import Lakehouse
from cartwheel.sources.versions import publish

BACKTEST_VERSION = "GBT_v1"
AHEAD_VERSION = "GBT_ahead_v1"


def _models_root(spark: SparkSession, source_dir: str) -> str:
    return f"{common.lakehouse(spark, source_dir).root}/models"


def fit_and_save(weekly: DataFrame, path: str, boundary: str = TIME_BOUNDARY,
                 input_version: str = "") -> tuple[DataFrame, PipelineModel]:
    """Split weekly sales by time, fit the regressor on the training weeks and publish it."""
    weeks = split_by_time(weekly, "week_start_date", boundary).cache()
    model = dm.fit_regressor(weeks.filter(F.col("side") == "train"), dm.BACKTEST_FEATURES,
                             "total_sales")
    publish(weekly.sparkSession, path, model.save, input_version)
    return weeks, model


def _fit(spark: SparkSession, source_dir: str) -> tuple[DataFrame, PipelineModel]:
    return fit_and_save(weekly_sales(spark, source_dir), f"{_models_root(spark, source_dir)}/demand",
                        input_version=common.input_version(spark, source_dir))


def demand_model(spark: SparkSession, source_dir: str) -> tuple[DataFrame, PipelineModel]:
    """Weekly sales split by time and the regressor fitted on the training weeks."""
    return fitted.shared(spark, source_dir, "demand", lambda: _fit(spark, source_dir))


def _holdout(spark: SparkSession, source_dir: str, version: str) -> DataFrame:
    return holdout_of(*demand_model(spark, source_dir), version)


def holdout_of(weeks: DataFrame, model: PipelineModel, version: str = BACKTEST_VERSION) -> DataFrame:
    """Hold-out weeks with actuals, predictions and the model version."""
    test = weeks.filter(F.col("side") == "test")
    return dm.predict(model, test).select(
        "year", "week_of_year", "total_sales", "total_orders", "week_start_date",
        F.col("prediction").cast("double").alias("prediction"),
        F.lit(version).alias("model_version"))


def demand_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training and hold-out week counts with hold-out R squared and RMSE."""
    return evaluation_of(*demand_model(spark, source_dir))


def evaluation_of(weeks: DataFrame, model: PipelineModel) -> DataFrame:
    held = holdout_of(weeks, model)
    metrics = regression_report(held, "total_sales", "prediction")
    def weeks_on(side: str):
        return weeks.filter(F.col("side") == side).agg(F.count(F.lit(1))).scalar()

    return metrics.select(weeks_on("train").alias("train_weeks"),
                          weeks_on("test").alias("test_weeks"), "r2", "rmse")


def publish_demand(spark: SparkSession, lake: Lakehouse, weeks: DataFrame, model: PipelineModel,
                   version: str = BACKTEST_VERSION) -> DataFrame:
    """Store the regressor's evaluation and the hold-out predictions (written once)."""
    lake.write_table(evaluation_of(weeks, model), common.GOLD, "demand_evaluation")
    lake.write_table(holdout_of(weeks, model, version), common.GOLD, "demand_forecasts")
    return lake.read_table(spark, common.GOLD, "demand_forecasts")


def demand_forecasts(spark: SparkSession, source_dir: str,
                     version: str = BACKTEST_VERSION) -> DataFrame:
    """Fit (or reuse) the weekly regressor, record its evaluation and publish the
    hold-out weeks with actuals, predictions and the model version."""
    weeks, model = demand_model(spark, source_dir)
    return publish_demand(spark, common.lakehouse(spark, source_dir), weeks, model, version)


def forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and predicted revenue per hold-out week, in week order."""
    return (_holdout(spark, source_dir, BACKTEST_VERSION)
            .select("week_start_date", F.col("total_sales").alias("actual_sales"),
                    F.col("prediction").alias("predicted_sales"))
            .orderBy("week_start_date"))


def forecast_ahead(spark: SparkSession, source_dir: str, horizon: int = 4,
                   version: str = AHEAD_VERSION) -> DataFrame:
    """Train on past weeks with features known ``horizon`` weeks earlier and predict
    the ``horizon`` weeks after the data ends; the model is saved."""
    rows = forecast_ahead_features(spark, source_dir, horizon).cache()
    model = dm.fit_regressor(rows, dm.AHEAD_FEATURES, "target_revenue")
    publish(spark, f"{_models_root(spark, source_dir)}/demand_ahead", model.save, common.input_version(spark, source_dir))
    future = rows.filter(F.col("target_revenue").isNull())
    return (dm.predict(model, future)
            .select("week_start", F.col("prediction").cast("double").alias("predicted_revenue"),
                    F.lit(version).alias("model_version"))
            .orderBy("week_start"))


def stock_forecast(spark: SparkSession, rows: DataFrame, path: str, horizon: int = 4, input_version: str = "") -> DataFrame:
    """Predicted units of the last ``horizon`` weeks and the next, from ``unit_features``.

    One regressor learns from all categories together.  The back-test has one of its own that
    never sees the weeks it predicts; the one for future weeks learns from every week and is
    published at ``path``.  Without weeks to learn from, predictions are 0.
    """
    rows = rows.cache()

    def forecast(phase: str, known: Column, wanted: Column) -> DataFrame:
        weeks = rows.filter(wanted)
        if rows.filter(known).isEmpty():
            predicted = weeks.withColumn("prediction", F.lit(0.0))
        else:
            model = dm.fit_regressor(rows.filter(known), UNIT_FEATURES, "units")
            if phase == "future":
                publish(spark, path, model.save, input_version)
            predicted = dm.predict(model, weeks)
        return predicted.select(CATEGORY, "week_start", F.lit(phase).alias("phase"), "units",
                                F.greatest("prediction", F.lit(0.0)).alias("predicted_units"))

    ahead = F.col("ahead")
    with ThreadPoolExecutor(max_workers=2) as pool:  # two independent fits of many small jobs
        backtest = pool.submit(forecast, "backtest", ahead <= -horizon, (ahead > -horizon) & (ahead <= 0))
        future = pool.submit(forecast, "future", ahead <= 0, ahead > 0)
        return backtest.result().unionByName(future.result())


def category_stock_forecast(spark: SparkSession, source_dir: str, horizon: int = 4) -> DataFrame:
    """Units that each product category sells in each of the next four weeks, next to a
    back-test on the last four."""
    units = category_units(common.tx(spark, source_dir), common.raw(spark, source_dir, "products"))
    return stock_forecast(spark, unit_features(units, horizon), f"{_models_root(spark, source_dir)}/stock", horizon,
                          common.input_version(spark, source_dir))

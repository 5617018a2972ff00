"""Repeat purchases: who is likely to order again, for campaigns that should reach them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.models.metrics import area_under_roc
from cartwheel.models.repeats import PROBABILITY, fit_repeats, score_repeats
from cartwheel.operators.repeats import AS_OF, BOUGHT_AGAIN, buyer_history
from cartwheel.plans import common
from cartwheel.sources.versions import publish

#: First of the last 90 days in which orders are complete.
FORECAST_FROM = dt.date(2018, 5, 22)


def repeat_purchase_predictions(spark: SparkSession, source_dir: str, as_of: dt.date = FORECAST_FROM,
                                horizon: int = 90) -> DataFrame:
    """Chance that each earlier buyer orders again in the ``horizon`` days from ``as_of``, and
    whether that happened.

    The model learns from what was known ``horizon`` days earlier and the purchases since, so
    nothing from ``as_of`` on reaches a prediction.  It is saved, and its area under the ROC
    curve goes to ``gold.repeat_purchase_evaluation``.
    """
    lake, learned_from = common.lakehouse(spark, source_dir), as_of - dt.timedelta(days=horizon)
    history = buyer_history(common.silver_orders(spark, source_dir), common.silver_items(spark, source_dir),
                            common.customers(spark, source_dir), common.silver_clickstream(spark, source_dir),
                            [learned_from, as_of], horizon).cache()
    on = lambda day: history.filter(F.col(AS_OF) == F.lit(day).cast("timestamp_ntz"))
    model = fit_repeats(on(learned_from))
    if model is not None:
        publish(spark, f"{lake.root}/models/repeat_purchase", model.save, common.input_version(spark, source_dir))
    lake.write_table(score_repeats(model, on(as_of)), common.GOLD, "repeat_purchase_predictions")
    history.unpersist()
    found = lake.read_table(spark, common.GOLD, "repeat_purchase_predictions")
    quality = None if model is None else area_under_roc(found, BOUGHT_AGAIN, PROBABILITY)
    lake.write_table(spark.createDataFrame([(as_of, found.count(), quality)], "as_of date, buyers bigint, auc double"),
                     common.GOLD, "repeat_purchase_evaluation")
    return found

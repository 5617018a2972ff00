"""The whole chain in dependency order: raw -> silver -> gold features -> models.

Every step reads only what earlier steps stored and replaces its own tables whole.
Finished steps are logged with a fingerprint of the raw input, so a rerun after a stop
skips what already completed on unchanged input and redoes only the rest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartwheel.operators.interactions import valid_interactions
from cartwheel.operators.timeseries import weekly_sales
from cartwheel.operators.transactions import transactions
from cartwheel.plans import churn, common, demand, recommend
from cartwheel.plans.features import write_gold_features
from cartwheel.plans.silver import write_silver
from cartwheel.sources.tables import Lakehouse

#: Steps by what they depend on: those of one group only read what earlier groups stored.
GROUPS = (("build_silver",), ("build_gold_features",),
          ("product_recommendations", "churn_predictions", "demand_forecasts"))
STEPS = tuple(step for group in GROUPS for step in group)

STORED = (
    ("silver", "orders"), ("silver", "order_items"), ("silver", "customers"),
    ("silver", "clickstream"), ("gold", "customer_360"), ("gold", "interaction_matrix"),
    ("gold", "product_recommendations"), ("gold", "churn_predictions"),
    ("gold", "demand_forecasts"),
)

def _log_path(lake: Lakehouse) -> str:
    return f"{lake.root}/refresh_log"


def completed_steps(spark: SparkSession, lake: Lakehouse, fingerprint: str) -> set[str]:
    try:
        log = spark.read.parquet(_log_path(lake))
    except AnalysisException:
        return set()
    return {r["step"] for r in log.filter(F.col("fingerprint") == fingerprint).collect()}


def _mark_done(spark: SparkSession, lake: Lakehouse, fingerprint: str, step: str) -> None:
    spark.createDataFrame([(fingerprint, step)], "fingerprint string, step string") \
         .write.mode("append").parquet(_log_path(lake))


def _run_step(spark: SparkSession, source_dir: str, lake: Lakehouse, step: str) -> None:
    models = f"{lake.root}/models"
    if step == "build_silver":
        write_silver(spark, source_dir, lake)
    elif step == "build_gold_features":
        write_gold_features(spark, lake)
    elif step == "product_recommendations":
        matrix = lake.read_table(spark, common.GOLD, "interaction_matrix")
        rec = recommend.fit(spark, valid_interactions(matrix))
        recommend.rs.save_recommender(rec, f"{models}/recommender", common.input_version(spark, source_dir))
        recommend.publish_recommendations(spark, lake, rec)
    elif step == "churn_predictions":
        c360 = lake.read_table(spark, common.GOLD, "customer_360")
        split, model = churn.fit_and_save(c360, f"{models}/churn", common.input_version(spark, source_dir))
        churn.publish_churn(spark, lake, split, model)
    elif step == "demand_forecasts":
        tx = transactions(lake.read_table(spark, common.SILVER, "orders"),
                          lake.read_table(spark, common.SILVER, "order_items"))
        weeks, model = demand.fit_and_save(weekly_sales(tx), f"{models}/demand",
                                           input_version=common.input_version(spark, source_dir))
        demand.publish_demand(spark, lake, weeks, model)
    else:
        raise ValueError(f"unknown step {step!r}")


def run_chain(spark: SparkSession, source_dir: str, lake: Lakehouse) -> DataFrame:
    """Run every step not yet logged for this input, then report the stored tables.

    The models are fitted at the same time: boosting consists of many small jobs that leave
    most of a cluster to the recommender.  A step that fails doesn't undo the others.
    """
    fingerprint = common.input_version(spark, source_dir)
    done = completed_steps(spark, lake, fingerprint)
    for group in GROUPS:
        with ThreadPoolExecutor(max_workers=len(group)) as pool:
            running = {pool.submit(_run_step, spark, source_dir, lake, step): step for step in group if step not in done}
            failures = []
            for finished in as_completed(running):  # one thread writes the log
                if finished.exception() is None:
                    _mark_done(spark, lake, fingerprint, running[finished])
                else:
                    failures.append(finished.exception())
        if failures:
            raise failures[0]
    rows = [(layer, table, lake.read_table(spark, layer, table).count())
            for layer, table in STORED]
    return spark.createDataFrame(rows, "layer string, table_name string, rows_written bigint")


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw to silver to gold to models for one source folder, resumable after a stop."""
    return run_chain(spark, source_dir, common.lakehouse(spark, source_dir))

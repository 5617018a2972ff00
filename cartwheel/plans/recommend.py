"""Recommender jobs: training and publishing, evaluation, targeted and served top-k."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartwheel.models import recommender as rs
from cartwheel.operators.interactions import valid_interactions as valid_of
from cartwheel.operators.reports import stage_counts
from cartwheel.operators.sampling import split_random
from cartwheel.plans import common, fitted
from cartwheel.plans.features import interaction_matrix, valid_interactions
from cartwheel.session import run_setting
from cartwheel.sources.tables import Lakehouse
from cartwheel.sources.versions import published_folder

#: Splits the training side once more, into pairs to fit and pairs to choose settings by.
TUNING_SEED = 43


def model_path(spark: SparkSession, source_dir: str) -> str:
    return f"{common.lakehouse(spark, source_dir).root}/models/recommender"


def fit(spark: SparkSession, valid: DataFrame) -> rs.Recommender:
    """Fit with as many factor blocks, and so tasks at once, as ``cartwheel.recommender.blocks``
    says, or else the data needs.  The cluster's size must not change the model."""
    return rs.fit_recommender(valid, blocks=run_setting(spark, "recommender.blocks", 0))


def fit_and_save(spark: SparkSession, source_dir: str, valid: DataFrame) -> rs.Recommender:
    rec = fit(spark, valid)
    rs.save_recommender(rec, model_path(spark, source_dir), common.input_version(spark, source_dir))
    return rec


def recommender(spark: SparkSession, source_dir: str) -> rs.Recommender:
    """The recommender for this source: fitted (and saved with its id maps) on first use."""
    return fitted.shared(spark, source_dir, "recommender", lambda: fit_and_save(
        spark, source_dir, valid_interactions(spark, source_dir)))


def split_interactions(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Valid interactions with their side of the reproducible 80/20 split."""
    return split_random(valid_interactions(spark, source_dir),
                        ["customer_unique_id", "product_id"], seed=seed)


def recommender_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the matrix, the valid rows and each side of the split."""
    matrix = interaction_matrix(spark, source_dir)
    valid = valid_of(matrix)
    sides = split_random(valid, ["customer_unique_id", "product_id"])
    return stage_counts({"matrix": matrix, "valid": valid,
                         "train": sides.filter(F.col("side") == "train"),
                         "test": sides.filter(F.col("side") == "test")})


def publish_recommendations(spark: SparkSession, lake: Lakehouse, rec: rs.Recommender,
                            k: int = 10) -> DataFrame:
    """Store the recommender's evaluation and every trained person's top ``k``."""
    lake.write_table(rs.evaluate_recommender(rec), common.GOLD, "recommender_evaluation")
    lake.write_table(rs.recommend_all(rec, k), common.GOLD, "product_recommendations")
    return lake.read_table(spark, common.GOLD, "product_recommendations")


def product_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Fit (or reuse) the recommender, record its evaluation and publish the top ``k``
    products of every trained person to the gold layer."""
    return publish_recommendations(spark, common.lakehouse(spark, source_dir),
                                   recommender(spark, source_dir), k)


def recommender_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test pairs, scorable test pairs and their RMSE for the shared recommender."""
    return rs.evaluate_recommender(recommender(spark, source_dir))


def recommender_ranking_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hit rate, precision and recall of top-10 lists, next to those of plain bestsellers."""
    return rs.evaluate_ranking(recommender(spark, source_dir))


def choose_setting(rates: dict[tuple[int, float], float | None]) -> tuple[int, float]:
    """The (rank, alpha) with the highest hit rate; the smallest among equals, or if none is known."""
    return min(rates, key=lambda setting: (-(rates[setting] or 0.0), setting))


def tune_recommender(spark: SparkSession, source_dir: str, ranks: tuple[int, ...] = (10, 20),
                     alphas: tuple[float, ...] = (1.0, 40.0), k: int = 10) -> DataFrame:
    """Choose rank and confidence weight by how often top-``k`` lists foresee held-out products.

    The settings compete on a second split of the training side.  Only the winner is fitted on
    the whole training side, saved with its id maps and measured on the test side.
    """
    blocks = run_setting(spark, "recommender.blocks", 0)
    sides = split_interactions(spark, source_dir)
    pairs = rs.prepare_pairs(sides.filter(F.col("side") == "train").drop("side"), seed=TUNING_SEED)

    def measure(setting: tuple[int, float]) -> Row:
        rec = rs.fit_prepared(pairs, setting[1], blocks=blocks, rank=setting[0])
        return rs.evaluate_recommended(rec, k).select("persons", "hit_rate").first()

    # Two fits at once: one's tasks fill the cores that the other leaves idle between its stages.
    settings = list(product(ranks, alphas))
    with ThreadPoolExecutor(max_workers=2) as pool:
        measured = dict(zip(settings, pool.map(measure, settings)))
    pairs[2].unpersist()
    chosen = choose_setting({setting: found["hit_rate"] for setting, found in measured.items()})
    best = rs.fit_recommender(sides.drop("side"), chosen[1], blocks=blocks, rank=chosen[0])
    path = f"{common.lakehouse(spark, source_dir).root}/models/tuned_recommender"
    rs.save_recommender(best, path, common.input_version(spark, source_dir))
    test_rate = rs.evaluate_recommended(best, k).first()["hit_rate"]
    best.interactions.unpersist()
    rows = [(*setting, *found, setting == chosen, test_rate if setting == chosen else None)
            for setting, found in measured.items()]
    return spark.createDataFrame(rows, "rank int, alpha double, persons bigint, hit_rate double, "
                                       "chosen boolean, test_hit_rate double")


def parse_score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged request with its parse status and the person key it names."""
    return rs.parsed_requests(common.raw(spark, source_dir, "score_requests"))


def recommend_for_users(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` products for the persons asking in the request log."""
    persons = (parse_score_requests(spark, source_dir)
               .filter(F.col("user_key").isNotNull())
               .select(F.col("user_key").alias("customer_unique_id")))
    return rs.recommend_for(recommender(spark, source_dir), persons, k)


def recommendations_exclude_seen(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products per trained person, leaving out its training-side products."""
    return rs.recommend_unseen(recommender(spark, source_dir), k)


def serve_recommendations(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Answer every logged request from the newest published model, one reply each, and
    store the replies.  Fits a model only if none is published for the present input."""
    path, version = model_path(spark, source_dir), common.input_version(spark, source_dir)
    if published_folder(spark, path, version) is None:
        recommender(spark, source_dir)
    saved = rs.load_recommender(spark, path, version)
    replies = rs.serve_requests(saved, common.raw(spark, source_dir, "score_requests"), k)
    lake = common.lakehouse(spark, source_dir)
    lake.write_table(replies, common.GOLD, "recommendation_replies")
    return lake.read_table(spark, common.GOLD, "recommendation_replies")

"""Implicit-feedback ALS recommender over the interaction matrix.

Keys are numbered by :func:`cartwheel.operators.ranking.index_ids` (a distributed
dictionary, not a driver-side label list), the split is a seeded hash of the pair, and
top-k lists come from the products with the largest factors; the others are scored only for
persons on whose lists they could be.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.requests import PARSE_MESSAGES, parse_request
from cartwheel.models.metrics import rmse
from cartwheel.operators.ranking import global_index, index_ids
from cartwheel.operators.sampling import split_random
from cartwheel.session import ensure_checkpoint_dir
from cartwheel.sources.versions import publish, published_folder

USER = "customer_unique_id"
ITEM = "product_id"
STRENGTH = "interaction_strength"
#: Settings of the factorisation.
TRAINING_PARAMS = {"maxIter": 10, "regParam": 0.1, "rank": 10}
#: Training pairs for which the factorisation gets a block, and so a task, more than the first few.
#: Every iteration sends a product's factors once to each block with a person who knows it, and
#: each task reports to the driver, so many small blocks cost more than they spare.  A pair takes
#: some 16 bytes of a task's memory.
BLOCK_PAIRS, FEWEST_BLOCKS = 400_000, 8
#: Products whose factors are sent to the tasks at once, and scores a task holds at once.
ITEM_BLOCK, SCORES = 1 << 15, 1 << 22
#: Products that a person is first scored for, and how many times more each further try takes.
FIRST_TRY, GROWTH = 1 << 9, 8
#: A person's products, best first, and their scores.
LIST_COLUMNS = ["user_idx", "items", "predictions"]
UNKNOWN_USER_MESSAGE = "unknown user_id"


@dataclass
class Recommender:
    """A fitted model with its id dictionaries; ``interactions`` (the indexed, split
    valid rows) is present for a model fitted in this session."""

    model: ALSModel
    users: DataFrame  # (customer_unique_id, idx)
    items: DataFrame  # (product_id, idx)
    interactions: DataFrame | None = None

    def training_pairs(self) -> DataFrame:
        if self.interactions is None:
            raise ValueError("training pairs are only known for a freshly fitted model")
        return self.interactions.filter(F.col("side") == "train")


def index_and_split(valid: DataFrame, seed: int = 42, train_fraction: float = 0.8):
    """Number persons and products over all valid rows, then split the pairs 80/20.

    The two dictionaries are independent jobs and are built concurrently.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        users_job, items_job = pool.submit(index_ids, valid, USER), pool.submit(index_ids, valid, ITEM)
        users, items = users_job.result(), items_job.result()
    indexed = (valid.join(users.withColumnRenamed("idx", "user_idx"), USER)
                    .join(items.withColumnRenamed("idx", "item_idx"), ITEM))
    return users, items, split_random(indexed, [USER, ITEM], train_fraction, seed)


def prepare_pairs(valid: DataFrame, seed: int = 42, train_fraction: float = 0.8) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both id dictionaries and the indexed, split pairs, kept for fits with several settings."""
    # Read three times (two dictionaries, then the indexed pairs): keep one copy.
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    users, items, indexed = index_and_split(valid, seed, train_fraction)
    indexed = indexed.persist(StorageLevel.MEMORY_AND_DISK)
    indexed.count()
    valid.unpersist()
    return users, items, indexed


def factor_blocks(pairs: int) -> int:
    """Blocks of persons, and of products, for that many training pairs."""
    return max(FEWEST_BLOCKS, pairs // BLOCK_PAIRS)


def fit_prepared(prepared: tuple[DataFrame, DataFrame, DataFrame], alpha: float = 1.0, seed: int = 42,
                 blocks: int | None = None, **params) -> Recommender:
    """Fit non-negative implicit ALS on the training side of ``prepare_pairs``, strength as
    confidence.

    ``params`` replace ``TRAINING_PARAMS``.  ``blocks`` is the number of user and item factor
    blocks, and so of tasks that fit at once; by default it grows with the training pairs.  It
    also seeds the factors, and never follows the cluster, so any cluster fits the same model.
    """
    users, items, indexed = prepared
    train = indexed.filter(F.col("side") == "train")
    blocks = blocks or factor_blocks(train.count())
    als = ALS(userCol="user_idx", itemCol="item_idx", ratingCol=STRENGTH, alpha=alpha, implicitPrefs=True,
              nonnegative=True, coldStartStrategy="drop", seed=seed,
              numUserBlocks=blocks, numItemBlocks=blocks, **(TRAINING_PARAMS | params))
    return Recommender(als.fit(train), users, items, indexed)


def fit_recommender(valid: DataFrame, alpha: float = 1.0, seed: int = 42, train_fraction: float = 0.8,
                    blocks: int | None = None, **params) -> Recommender:
    """Number and split the valid interactions, then fit on the training side."""
    return fit_prepared(prepare_pairs(valid, seed, train_fraction), alpha, seed, blocks, **params)


def write_recommender(rec: Recommender, folder: str) -> None:
    """Save the factors with both id maps in a new folder."""
    rec.model.save(f"{folder}/als")
    rec.users.write.parquet(f"{folder}/user_map")
    rec.items.write.parquet(f"{folder}/item_map")


def read_recommender(spark: SparkSession, folder: str) -> Recommender:
    return Recommender(ALSModel.load(f"{folder}/als"), spark.read.parquet(f"{folder}/user_map"),
                       spark.read.parquet(f"{folder}/item_map"))


def save_recommender(rec: Recommender, path: str, input_version: str = "") -> str:
    """Save the factors with both id maps as the newest version below ``path``."""
    return publish(rec.users.sparkSession, path, lambda folder: write_recommender(rec, folder), input_version)


def load_recommender(spark: SparkSession, path: str, input_version: str | None = None) -> Recommender:
    """The newest published version."""
    path = published_folder(spark, path, input_version)
    if path is None:
        raise ValueError("no recommender has been published")
    return read_recommender(spark, path)


def _tries(items: list, later: np.ndarray | None) -> list[tuple]:
    """Ids and factors of more and more of the products, largest factors first, each time with
    the largest factors among all others (None when there are no others)."""
    ids, factors = np.array([r["id"] for r in items], np.int32), np.array([r["features"] for r in items], np.float32)
    order, tries, width = np.argsort(-factors.max(axis=1), kind="stable"), [], FIRST_TRY
    while not tries or len(tries[-1][0]) < len(ids):
        some, others = np.sort(order[:width]), factors[order[width:]]
        if later is not None:
            others = np.vstack([others, later])
        tries.append((ids[some], factors[some], others.max(axis=0) if len(others) else None))
        width *= GROWTH
    return tries


def _top_products(items: list, k: int, later: np.ndarray | None = None):
    """Tasks that find the best of ``items`` for persons, with their factors and seen products:
    one row per person with its products and their scores, best first.

    No factor is negative, so no product scores more than the largest factors of all products
    together.  A person's list is complete once its last score is at least what that bound
    leaves to the products not scored yet.  ``later`` has the largest factors among products
    outside ``items``; a person to whom those may matter gets null for a list.
    """
    tries = _tries(items, later)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            people, n = batch["id"], batch.num_rows
            persons = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            seen = batch["seen"].flatten().to_numpy(zero_copy_only=False)
            seen_by = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(batch["seen"]), 0).to_numpy(zero_copy_only=False))
            left = np.arange(n)
            for ids, factors, others in tries:
                step, unsettled = max(1, SCORES // len(ids)), []
                for some in (left[i:i + step] for i in range(0, len(left), step)):
                    scores = persons[some] @ factors.T
                    row = np.full(n, -1)
                    row[some] = np.arange(len(some))
                    row, place = row[seen_by], np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
                    struck = (row >= 0) & (ids[place] == seen)
                    scores[row[struck], place[struck]] = -np.inf
                    if k < len(ids):
                        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                    else:
                        best = np.broadcast_to(np.arange(len(ids)), scores.shape)
                    # Matrix products round by their size; these scores don't depend on who else is in the batch.
                    values = np.where(np.take_along_axis(scores, best, axis=1) > -np.inf,
                                      (persons[some][:, None] * factors[best]).sum(axis=2), np.float32(-np.inf))
                    order = np.lexsort((best, -values), axis=1)
                    best, values = np.take_along_axis(best, order, axis=1), np.take_along_axis(values, order, axis=1)
                    settled = np.ones(len(some), bool)
                    if others is not None:  # a little more than the bound, for rounding
                        settled = (values[:, -1] >= persons[some] @ others * np.float32(1.00001)) & (values.shape[1] >= k)
                        unsettled.append(some[~settled])
                    best, values = best[settled], values[settled]
                    kept = values > -np.inf
                    ends = pa.array(np.concatenate([[0], kept.sum(axis=1).cumsum()]), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [people.take(pa.array(some[settled])), pa.ListArray.from_arrays(ends, pa.array(ids[best[kept]], pa.int32())),
                         pa.ListArray.from_arrays(ends, pa.array(values[kept], pa.float32()))], LIST_COLUMNS)
                left = np.concatenate(unsettled) if unsettled else left[:0]
            yield pa.RecordBatch.from_arrays([people.take(pa.array(left)), pa.nulls(len(left), pa.list_(pa.int32())),
                                              pa.nulls(len(left), pa.list_(pa.float32()))], LIST_COLUMNS)

    return score


def _lists(rec: Recommender, k: int, persons: DataFrame | None = None, unseen: bool = False) -> list[tuple[DataFrame, DataFrame]]:
    """Top ``k`` trained products of trained persons (all, or those whose ``user_idx`` is in
    ``persons``), if ``unseen`` only products without a training pair.  Lists have one row per
    person and come in parts, each with the names of all products that may be on them.

    The products with the largest factors, at most ``ITEM_BLOCK``, go to the tasks and settle
    nearly every list.  Persons for whom others could matter are scored for all products, in
    blocks of that size, so a task's memory is bounded whatever the catalogue.
    """
    spark, users, products = rec.users.sparkSession, rec.model.userFactors, rec.model.itemFactors
    if persons is not None:
        users = users.join(persons, F.col("id") == F.col("user_idx"), "left_semi")

    def lists(users: DataFrame, items: list, inside: Column | DataFrame, later: np.ndarray | None = None) -> DataFrame:
        """Lists from ``items`` alone; ``inside`` picks their training pairs."""
        if unseen:
            pairs = rec.training_pairs().select("user_idx", "item_idx")
            pairs = pairs.filter(inside) if isinstance(inside, Column) else pairs.join(F.broadcast(inside), "item_idx", "left_semi")
            seen = pairs.groupBy("user_idx").agg(F.collect_set("item_idx").alias("seen"))
            users = users.join(seen, F.col("id") == F.col("user_idx"), "left")
        else:
            users = users.withColumn("seen", F.lit(None).cast("array<int>"))
        return users.select("id", "features", "seen").mapInArrow(
            _top_products(items, k, later), "user_idx int, items array<int>, predictions array<float>")

    count = products.count()
    if not count:
        return []
    # Sorting once more after the limit merges the candidates in a task, not on the driver.
    largest = products.orderBy(F.array_max("features").desc(), "id").limit(ITEM_BLOCK).orderBy("id").collect()
    head = spark.createDataFrame([(r["id"],) for r in largest], "item_idx int")
    names = F.broadcast(rec.items.join(F.broadcast(head), F.col("idx") == F.col("item_idx"), "left_semi"))
    if count <= ITEM_BLOCK:
        return [(lists(users, largest, F.lit(True)), names)]
    others = products.join(F.broadcast(head), F.col("id") == F.col("item_idx"), "left_anti")
    later = others.agg(*[F.max(F.col("features")[i]) for i in range(rec.model.rank)]).first()
    ensure_checkpoint_dir(spark)
    # Kept, so that looking for undecided persons doesn't cost a second search.
    first = lists(users, largest, head, np.array(later, np.float32)).checkpoint()
    undecided, parts = first.filter("items IS NULL").select("user_idx"), []
    settled = first.filter("items IS NOT NULL"), names
    if undecided.isEmpty():
        return [settled]
    blocks, users = -(-count // ITEM_BLOCK), users.join(undecided, F.col("id") == F.col("user_idx"), "left_semi")
    for block in range(blocks):
        of_block = lambda item: F.floor(F.col(item) / ITEM_BLOCK) % blocks == block
        items = products.filter(of_block("id")).orderBy("id").collect()
        if items:
            parts.append(lists(users, items, of_block("item_idx")))
    best = F.slice(F.array_sort(F.flatten(F.collect_list(F.transform(
        F.arrays_zip("items", "predictions"), lambda r: F.struct((-r["predictions"]).alias("below"), r["items"].alias("item")))))), 1, k)
    rest = reduce(DataFrame.unionByName, parts).groupBy("user_idx").agg(best.alias("best")).select(
        "user_idx", F.col("best.item").alias("items"), F.transform("best.below", lambda below: -below).alias("predictions"))
    return [settled, (rest, rec.items)]


def _top(rec: Recommender, k: int, persons: DataFrame | None = None, unseen: bool = False) -> DataFrame:
    """The lists of ``_lists`` with a row per product, under the original keys."""
    users = rec.users.withColumnRenamed("idx", "user_idx")
    if persons is not None:
        users = users.join(persons.select(USER).distinct(), USER, "left_semi")
    parts = []
    for lists, names in _lists(rec, k, None if persons is None else users.select("user_idx"), unseen):
        ranked = lists.join(users, "user_idx").select(USER, F.posexplode(F.arrays_zip("items", "predictions")).alias("place", "r"))
        parts.append(ranked.join(names, F.col("r.items") == F.col("idx")).select(
            USER, ITEM, F.col("r.predictions").alias("prediction"), (F.col("place") + 1).alias("rank")))
    empty = f"{USER} string, {ITEM} string, prediction float, rank int"
    return reduce(DataFrame.unionByName, parts) if parts else rec.users.sparkSession.createDataFrame([], empty)


def recommend_all(rec: Recommender, k: int = 10) -> DataFrame:
    """Top ``k`` trained products for every trained person, seen ones included."""
    return _top(rec, k)


def recommend_for(rec: Recommender, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products for the persons in ``persons`` (a ``customer_unique_id``
    column); persons without training rows get none."""
    return _top(rec, k, persons).select(USER, "rank", ITEM, "prediction")


def recommend_unseen(rec: Recommender, k: int = 10, persons: DataFrame | None = None) -> DataFrame:
    """Top ``k`` products per trained person (of ``persons``, if given) among products it has
    no training pair with."""
    return _top(rec, k, persons, unseen=True).select(USER, "rank", ITEM, "prediction")


def score_pairs(rec: Recommender, pairs: DataFrame) -> DataFrame:
    """Predicted preference for (person, product) pairs given by their original keys.

    Pairs whose person or product was not trained are dropped, not scored.
    """
    indexed = (pairs.join(rec.users.withColumnRenamed("idx", "user_idx"), USER)
                    .join(rec.items.withColumnRenamed("idx", "item_idx"), ITEM))
    return rec.model.transform(indexed).drop("user_idx", "item_idx")


def evaluate_recommender(rec: Recommender) -> DataFrame:
    """Test pairs, pairs the model can score (person and product trained) and their RMSE
    between strength and predicted preference."""
    test = rec.interactions.filter(F.col("side") == "test")
    scored = rec.model.transform(test)
    stats = scored.agg(F.count(F.lit(1)).alias("scored_pairs"),
                       rmse(STRENGTH, "prediction").cast("double").alias("rmse"))
    return stats.select(test.agg(F.count(F.lit(1))).scalar().alias("test_pairs"),
                        "scored_pairs", "rmse")


def _targets(rec: Recommender) -> DataFrame:
    """What trained persons turned to on the test side among trained products, by their ids."""
    persons, products = (factors.select(F.col("id").alias(key)) for factors, key in
                         ((rec.model.userFactors, "user_idx"), (rec.model.itemFactors, "item_idx")))
    return (rec.interactions.filter((F.col("side") == "test") & (F.col(STRENGTH) > 0)).select("user_idx", "item_idx")
               .join(persons, "user_idx", "left_semi").join(products, "item_idx", "left_semi"))


def _ranking_summary(method: str, targets: DataFrame, k: int) -> DataFrame:
    """Persons with targets, and how well their lists of ``k`` cover those; ``found`` tells of
    every target whether it is on the list."""
    hits = F.col("hits")
    return (targets.groupBy("user_idx").agg(F.count("*").alias("targets"), F.count_if("found").alias("hits"))
                   .agg(F.count("*").alias("persons"), F.avg((hits > 0).cast("double")).alias("hit_rate"),
                        F.avg(hits / k).alias("precision"), F.avg(hits / F.col("targets")).alias("recall"))
                   .select(F.lit(method).alias("method"), "*"))


def evaluate_recommended(rec: Recommender, k: int = 10) -> DataFrame:
    """How often the recommender's lists of ``k`` unseen products hold what people turned to on
    the test side.  Only persons who turned to something there need lists."""
    targets = _targets(rec)
    parts = [lists.select("user_idx", "items") for lists, _ in _lists(rec, k, targets.select("user_idx"), unseen=True)]
    if not parts:  # nothing was trained, so there are no targets either
        return _ranking_summary("recommender", targets.withColumn("found", F.lit(False)), k)
    listed = targets.join(reduce(DataFrame.unionByName, parts), "user_idx", "left")
    return _ranking_summary("recommender", listed.select("user_idx", F.expr("array_contains(items, item_idx)").alias("found")), k)


def evaluate_bestsellers(rec: Recommender, k: int = 10) -> DataFrame:
    """The same for plain bestsellers that are new to each person.

    Bestseller lists are never built.  A product is on a person's list if fewer than ``k``
    better-selling products are new to that person: its place among all products, less the
    better-selling ones the person has seen.
    """
    train, targets = rec.training_pairs().select("user_idx", "item_idx", STRENGTH), _targets(rec)
    sales = train.groupBy("item_idx").agg(F.sum(STRENGTH).alias("sold")).join(rec.items, F.col("item_idx") == F.col("idx"))
    places = global_index(sales.drop("idx"), [F.col("sold").desc(), F.col(ITEM)], "place").select("item_idx", "place")
    known = train.join(targets, "user_idx", "left_semi").select("user_idx", "item_idx", F.lit(1).alias("seen"))
    better = Window.partitionBy("user_idx").orderBy("place")
    placed = (known.unionByName(targets.select("user_idx", "item_idx", F.lit(0).alias("seen"))).join(places, "item_idx")
                   .withColumn("seen_before", F.sum("seen").over(better)))
    found = F.col("place") - F.col("seen_before") < k
    return _ranking_summary("bestsellers", placed.filter("seen = 0").select("user_idx", found.alias("found")), k)


def evaluate_ranking(rec: Recommender, k: int = 10) -> DataFrame:
    """The recommender's lists of ``k`` products next to plain bestsellers."""
    return evaluate_recommended(rec, k).unionByName(evaluate_bestsellers(rec, k))


def serve_requests(rec: Recommender, requests: DataFrame, k: int = 5) -> DataFrame:
    """Answer every request row: top ``k`` products for its person, or an error reply.

    Each distinct person is scored once; answers are joined back to the requests, so
    repeated bodies get equal replies and a bad request never fails the job.
    """
    parsed = requests.select("request_id", parse_request("body").alias("p")).select(
        "request_id", "p.parse_status", "p.user_key")
    persons = parsed.filter(F.col("user_key").isNotNull()).select(F.col("user_key").alias(USER))
    recs = recommend_for(rec, persons, k)
    lists = recs.groupBy(USER).agg(
        F.array_sort(F.collect_list(F.struct("rank", ITEM, "prediction"))).alias("_recs"))
    lists = lists.select(F.col(USER).alias("_person"), F.transform(
        "_recs", lambda r: F.struct(r[ITEM].alias("product_id"),
                                    r["prediction"].alias("score"))).alias("recommendations"))
    answered = parsed.join(lists, parsed["user_key"] == lists["_person"], "left")
    return format_responses(answered)


def format_responses(answered: DataFrame) -> DataFrame:
    """Status, message and JSON reply per request from its parse status and its
    recommendations (null when the person has none)."""
    ok = F.col("recommendations").isNotNull()
    reason = F.col("parse_status")
    message = F.lit(UNKNOWN_USER_MESSAGE)
    for status, text in PARSE_MESSAGES.items():
        message = F.when(reason == status, F.lit(text)).otherwise(message)
    status = F.when(ok, F.lit("success")).otherwise(F.lit("error"))
    out = answered.select(
        "request_id", status.alias("status"), "recommendations",
        F.when(~ok, message).alias("message"))
    response = F.when(F.col("status") == "success",
                      F.to_json(F.struct("status", "recommendations"))).otherwise(
                      F.to_json(F.struct("status", "message")))
    return out.withColumn("response", response)


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Request id, arrival time, parse status and the person key when usable."""
    return requests.select("request_id", "received_at", parse_request("body").alias("p")).select(
        "request_id", "received_at", "p.parse_status", "p.user_key")


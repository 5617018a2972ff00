"""Learned results: planted signal shows the models learn; invariants pin what is fixed."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartwheel.models import recommender as rs
from cartwheel.plans import demand, features, recommend
from tests.conftest import source


def test_recommender_learns_planted_groups(spark):
    # Made-up interactions: two disjoint groups of persons and products.
    rng = random.Random(11)
    rows = []
    for u in range(40):
        group = 0 if u < 20 else 10
        for i in rng.sample(range(10), 7):
            rows.append((f"user{u:02d}", f"item{group + i:02d}", rng.choice([1, 3, 5, 9])))
    valid = spark.createDataFrame(rows, "customer_unique_id string, product_id string, "
                                        "interaction_strength bigint")
    rec = rs.fit_recommender(valid, seed=42)
    top = rs.recommend_unseen(rec, k=3).collect()
    in_group = [(int(r["customer_unique_id"][4:]) < 20) == (int(r["product_id"][4:]) < 10)
                for r in top]
    assert len(top) > 0 and sum(in_group) / len(in_group) >= 0.9


def test_recommendation_invariants(spark):
    base = source("sf0.01")
    rec = recommend.recommender(spark, base)
    train = rec.training_pairs()
    trained_items = train.select("item_idx").distinct().count()
    trained_users = {r[0] for r in train.select("customer_unique_id").distinct().collect()}
    recs = recommend.product_recommendations(spark, base).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["customer_unique_id"], []).append(r)
    assert set(by_user) == trained_users
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, trained_items) + 1))
        assert len({r["product_id"] for r in rows}) == len(rows)
        preds = [r["prediction"] for r in rows]
        assert all(a >= b for a, b in zip(preds, preds[1:]))


def test_exclude_seen_never_returns_training_pairs(spark):
    base = source("sf0.01")
    rec = recommend.recommender(spark, base)
    train = rec.training_pairs().select("customer_unique_id", "product_id")
    out = recommend.recommendations_exclude_seen(spark, base)
    assert out.join(train, ["customer_unique_id", "product_id"]).count() == 0
    n_items = rec.model.itemFactors.count()
    seen = {r[0]: r[1] for r in train.groupBy("customer_unique_id").count().collect()}
    counts = {r[0]: r[1] for r in out.groupBy("customer_unique_id").count().collect()}
    for user, s in seen.items():
        assert counts.get(user, 0) == min(10, n_items - s)
    ranks = out.groupBy("customer_unique_id").agg(F.max("rank"), F.count("*")).collect()
    assert all(r[1] == r[2] for r in ranks)


@pytest.mark.parametrize("block", [7, 1 << 15])
def test_unseen_products_match_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(rs, "ITEM_BLOCK", block)
    rng = random.Random(3)
    rows = [(f"u{u}", f"p{i}", rng.randint(1, 9)) for u in range(30) for i in range(25) if u == 0 or rng.random() < 0.3]
    rec = rs.fit_recommender(spark.createDataFrame(rows, f"{rs.USER} string, {rs.ITEM} string, {rs.STRENGTH} bigint"), blocks=2)
    items = {r["id"]: np.array(r["features"]) for r in rec.model.itemFactors.collect()}
    users = {r["id"]: np.array(r["features"]) for r in rec.model.userFactors.collect()}
    seen = {(r["user_idx"], r["item_idx"]) for r in rec.training_pairs().collect()}
    names = [{r["idx"]: r[0] for r in m.collect()} for m in (rec.users, rec.items)]
    got = {}
    for r in sorted(rs.recommend_unseen(rec, 5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r[rs.USER], []).append((r["rank"], r[rs.ITEM], r["prediction"]))
    for u, factors in users.items():
        scores = sorted((-float(f @ factors), i) for i, f in items.items() if (u, i) not in seen)[:5]
        mine = got.get(names[0][u], [])
        assert [r[0] for r in mine] == [*range(1, len(scores) + 1)]
        assert np.allclose([r[2] for r in mine], [-s for s, _ in scores], atol=1e-5)


def small_recommender(spark, seed=3):
    # Made-up interactions; the first person knows every product.
    rng = random.Random(seed)
    rows = [(f"u{u}", f"p{i}", rng.randint(1, 9)) for u in range(30) for i in range(25) if u == 0 or rng.random() < 0.3]
    return rs.fit_recommender(spark.createDataFrame(rows, f"{rs.USER} string, {rs.ITEM} string, {rs.STRENGTH} bigint"), blocks=2)


@pytest.mark.parametrize("block", [7, 16, 1 << 15])
def test_lists_settled_early_match_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(rs, "ITEM_BLOCK", block)
    monkeypatch.setattr(rs, "FIRST_TRY", 6)
    monkeypatch.setattr(rs, "GROWTH", 2)
    rec = small_recommender(spark)
    items = np.array([r["features"] for r in rec.model.itemFactors.collect()])
    users = {r[rs.USER]: np.array(r["features"]) for r in
             rec.model.userFactors.join(rec.users, F.col("id") == F.col("idx")).collect()}
    some = spark.createDataFrame([("u1",), ("u1",), ("u4",), ("nobody",)], f"{rs.USER} string")
    for found, persons in ((rs.recommend_all(rec, 5), set(users)), (rs.recommend_for(rec, some, 5), {"u1", "u4"})):
        got = {}
        for r in sorted(found.collect(), key=lambda r: r["rank"]):
            got.setdefault(r[rs.USER], []).append(r)
        assert set(got) == persons
        for person, rows in got.items():
            assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and len({r[rs.ITEM] for r in rows}) == 5
            assert np.allclose([r["prediction"] for r in rows], np.sort(items @ users[person])[::-1][:5], atol=1e-5)


def test_unseen_products_for_some_persons_only(spark):
    rec = small_recommender(spark)
    some = spark.createDataFrame([("u1",), ("u4",)], f"{rs.USER} string")
    every = {tuple(r) for r in rs.recommend_unseen(rec, 5).collect()}
    assert {tuple(r) for r in rs.recommend_unseen(rec, 5, some).collect()} == {r for r in every if r[0] in ("u1", "u4")}


def test_factor_blocks_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK_PAIRS", 10)
    rows = [(f"u{i}", f"p{j}", i + j + 1) for i in range(30) for j in range(6)]
    rec = rs.fit_recommender(spark.createDataFrame(rows, f"{rs.USER} string, {rs.ITEM} string, {rs.STRENGTH} bigint"))
    assert rec.model.userFactors.rdd.getNumPartitions() == rec.training_pairs().count() // 10 > rs.FEWEST_BLOCKS


def test_factor_blocks_are_a_run_setting(spark):
    rows = [(f"u{i}", f"p{j}", i + j + 1) for i in range(12) for j in range(6)]
    valid = spark.createDataFrame(rows, f"{rs.USER} string, {rs.ITEM} string, {rs.STRENGTH} bigint")
    spark.conf.set("cartwheel.recommender.blocks", "3")
    try:
        assert recommend.fit(spark, valid).model.userFactors.rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset("cartwheel.recommender.blocks")
    assert recommend.fit(spark, valid).model.userFactors.rdd.getNumPartitions() == 8


def test_evaluation_scores_exactly_the_trained_test_pairs(spark):
    base = source("sf0.01")
    rec = recommend.recommender(spark, base)
    ev = recommend.recommender_evaluation(spark, base).first()
    test = rec.interactions.filter(F.col("side") == "test")
    train = rec.training_pairs()
    scorable = (test.join(train.select("user_idx").distinct(), "user_idx", "left_semi")
                    .join(train.select("item_idx").distinct(), "item_idx", "left_semi"))
    assert ev["test_pairs"] == test.count()
    assert ev["scored_pairs"] == scorable.count()
    assert ev["rmse"] is not None and math.isfinite(ev["rmse"])


def test_serving_answers_every_request(spark):
    base = source("odd")
    replies = recommend.serve_recommendations(spark, base).collect()
    parsed = {r["request_id"]: r for r in recommend.parse_score_requests(spark, base).collect()}
    assert sorted(r["request_id"] for r in replies) == sorted(parsed)
    rec = recommend.recommender(spark, base)
    trained = {r[0] for r in rec.training_pairs().select("customer_unique_id").distinct().collect()}
    n_items = rec.model.itemFactors.count()
    by_body = {}
    for r in replies:
        key = parsed[r["request_id"]]["user_key"]
        body = json.loads(r["response"])
        assert body["status"] == r["status"]
        if key in trained:
            assert r["status"] == "success" and r["message"] is None
            assert len(r["recommendations"]) == min(5, n_items)
            scores = [x["score"] for x in r["recommendations"]]
            assert scores == sorted(scores, reverse=True)
        else:
            assert r["status"] == "error" and r["recommendations"] is None and r["message"]
        by_body.setdefault(key, set()).add(r["response"])
    assert all(len(v) == 1 for k, v in by_body.items() if k is not None)


def test_saved_recommender_reloads_with_same_answers(spark, scratch):
    base = source("sf0.01")
    rec = recommend.recommender(spark, base)
    path = f"{scratch}/reload-recommender"
    rs.save_recommender(rec, path)
    again = rs.load_recommender(spark, path)
    persons = rec.users.limit(20).select("customer_unique_id")
    a = {(r[0], r[1], r[2]) for r in rs.recommend_for(rec, persons, 5).collect()}
    b = {(r[0], r[1], r[2]) for r in rs.recommend_for(again, persons, 5).collect()}
    assert a == b


def test_demand_outputs(spark):
    base = source("sf0.01")
    forecasts = demand.demand_forecasts(spark, base).collect()
    holdout = [r for r in demand.demand_model(spark, base)[0].collect() if r["side"] == "test"]
    assert len(forecasts) == len(holdout)
    assert all(math.isfinite(r["prediction"]) and r["model_version"] == "GBT_v1" for r in forecasts)
    chart = demand.forecast_vs_actual(spark, base).collect()
    dates = [r["week_start_date"] for r in chart]
    assert dates == sorted(set(dates))
    ev = demand.demand_evaluation(spark, base).first()
    assert ev["test_weeks"] == len(holdout) and ev["rmse"] >= 0
    ahead = demand.forecast_ahead(spark, base).collect()
    spine_end = max(r["week_start"] for r in demand.forecast_ahead_features(spark, base)
                    .filter(F.col("target_revenue").isNotNull()).collect())
    assert [r["week_start"] for r in ahead] == [spine_end + dt.timedelta(weeks=i) for i in range(1, 5)]
    assert all(math.isfinite(r["predicted_revenue"]) for r in ahead)


def test_recommend_for_users_covers_exactly_the_trained_askers(spark):
    base = source("odd")
    rec = recommend.recommender(spark, base)
    asking = {r[0] for r in recommend.parse_score_requests(spark, base)
              .filter(F.col("user_key").isNotNull()).select("user_key").collect()}
    trained = {r[0] for r in rec.training_pairs().select("customer_unique_id").distinct().collect()}
    n_items = rec.model.itemFactors.count()
    out = recommend.recommend_for_users(spark, base).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r["customer_unique_id"], []).append(r)
    assert set(by_user) == asking & trained
    top10 = {}
    for r in rs.recommend_all(rec, 10).collect():
        top10.setdefault(r["customer_unique_id"], {})[r["product_id"]] = r["prediction"]
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(5, n_items) + 1))
        preds = [r["prediction"] for r in rows]
        assert all(a >= b for a, b in zip(preds, preds[1:]))
        # The same model ranks the same products first, whichever way it is asked.
        assert all(math.isclose(top10[user][r["product_id"]], r["prediction"], rel_tol=1e-6)
                   for r in rows if r["product_id"] in top10[user])


def counting_search(spark, monkeypatch):
    """Counts the persons that are scored for the products with the largest factors."""
    scored, search = spark.sparkContext.accumulator(0), rs._top_products

    def counted(items, k, later):
        score = search(items, k, later)
        if later is None:  # all products, for persons whose lists were undecided
            return score

        def run(batches):
            def count():
                for batch in batches:
                    scored.add(batch.num_rows)
                    yield batch
            return score(count())
        return run

    monkeypatch.setattr(rs, "ITEM_BLOCK", 24)
    monkeypatch.setattr(rs, "_top_products", counted)
    return scored


def test_large_catalogues_are_searched_once_per_person(spark, monkeypatch):
    rec, scored = small_recommender(spark), counting_search(spark, monkeypatch)
    assert rs.recommend_all(rec, 5).count() == 5 * scored.value == 5 * rec.model.userFactors.count()


def test_ranking_evaluation_searches_once_per_person(spark, monkeypatch):
    rec, scored = small_recommender(spark), counting_search(spark, monkeypatch)
    assert rs.evaluate_recommended(rec, 5).first()["persons"] == scored.value > 0


def test_factor_blocks_are_few_and_bounded_in_size():
    assert rs.factor_blocks(500_000) == 8
    for pairs in (5_000_000, 30_000_000):
        assert 250_000 <= pairs / rs.factor_blocks(pairs) <= 1_000_000

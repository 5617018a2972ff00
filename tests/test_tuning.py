"""Choosing the recommender's settings on held-out pairs of the training side."""

from pyspark.sql import functions as F

from cartwheel.models import recommender as rs
from cartwheel.operators.sampling import split_random
from cartwheel.plans import common, recommend
from tests.conftest import source


def test_choice_prefers_hits_then_small_settings():
    assert recommend.choose_setting({(10, 1.0): 0.1, (10, 40.0): 0.3, (20, 1.0): 0.3, (20, 40.0): 0.2}) == (10, 40.0)
    assert recommend.choose_setting({(20, 40.0): None, (10, 40.0): None, (20, 1.0): None, (10, 1.0): None}) == (10, 1.0)


def test_hit_rates_match_lists_compared_one_by_one(spark):
    base = source("sf0.001")
    rows = {(r["rank"], r["alpha"]): r for r in recommend.tune_recommender(spark, base).collect()}
    assert set(rows) == {(10, 1.0), (10, 40.0), (20, 1.0), (20, 40.0)}
    (chosen,) = [key for key, r in rows.items() if r["chosen"]]
    assert chosen == recommend.choose_setting({key: r["hit_rate"] for key, r in rows.items()})
    assert len({r["persons"] for r in rows.values()}) == 1
    assert all((r["test_hit_rate"] is None) == (key != chosen) for key, r in rows.items())

    # The saved winner, scored against the real test side without the library's evaluation.
    path = f"{common.lakehouse(spark, base).root}/models/tuned_recommender"
    saved = rs.load_recommender(spark, path, common.input_version(spark, base))
    assert saved.model.rank == chosen[0]
    pairs = [tuple(r) for r in recommend.split_interactions(spark, base)
             .select(rs.USER, rs.ITEM, "side", rs.STRENGTH).collect()]
    seen, wanted = {}, {}
    for user, item, side, _ in pairs:
        if side == "train":
            seen.setdefault(user, set()).add(item)
    trained = set().union(*seen.values())
    for user, item, side, strength in pairs:
        if side == "test" and strength > 0 and user in seen and item in trained:
            wanted.setdefault(user, set()).add(item)
    factors = lambda frame, names, key: {r[key]: r["features"] for r in frame.join(names, F.col("id") == F.col("idx")).collect()}
    users = factors(saved.model.userFactors, saved.users, rs.USER)
    items = factors(saved.model.itemFactors, saved.items, rs.ITEM)
    # Products with equal scores at the tenth place may go either way: count sure and possible hits.
    sure = possible = 0
    for user, targets in wanted.items():
        score = {i: sum(a * b for a, b in zip(users[user], f)) for i, f in items.items() if i not in seen[user]}
        ahead = lambda t, margin: sum(s > score[t] + margin for i, s in score.items() if i != t)
        sure += any(ahead(t, -1e-6) < 10 for t in targets)
        possible += any(ahead(t, 1e-6) < 10 for t in targets)
    assert sure <= round(rows[chosen]["test_hit_rate"] * len(wanted)) <= possible


def test_test_side_never_affects_the_choice(spark):
    base = source("sf0.001")
    sides = recommend.split_interactions(spark, base)
    assert sides.columns[-1] == "side"
    train = sides.filter("side = 'train'").drop("side")
    again = split_random(train, [rs.USER, rs.ITEM], seed=recommend.TUNING_SEED)
    held, kept = again.filter("side = 'test'").count(), again.filter("side = 'train'").count()
    assert held and held < kept
    assert again.join(sides.filter("side = 'test'"), [rs.USER, rs.ITEM], "left_semi").isEmpty()

"""Model versions, their history, streamed replies and the ranking evaluation."""

import pytest

from cartwheel.models import recommender as rs
from cartwheel.plans import common, recommend, recommend_sql, registry
from cartwheel.streaming.replies import answer_batch, read_replies
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck, source


def test_retried_batch_keeps_replies_and_adds_the_missing(spark, scratch):
    base, target = source("sf0.001"), f"{scratch}/retried-replies"
    requests = common.raw(spark, base, "score_requests")
    rec = recommend.recommender(spark, base)
    spark.createDataFrame([], "batch_id long, request_id long").write.partitionBy("batch_id").parquet(target)
    some = requests.filter("request_id % 2 = 0")
    answer_batch(some, 0, target, 1, rec)
    answer_batch(requests, 0, target, 2, rec)
    found = read_replies(spark, target).select("request_id", "model_version").collect()
    assert len(found) == requests.count()
    assert all(r["model_version"] == 1 + r["request_id"] % 2 for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_evaluation(spark, folder):
    base = source(folder)
    found = recommend.recommender_ranking_evaluation(spark, base)
    bestsellers = found.filter("method = 'bestsellers'")
    assert_same_rows(spark_rows(bestsellers),
                     duck_rows(duck(base), recommend_sql.BESTSELLER_RANKING_SQL, found.columns))

    rec = recommend.recommender(spark, base)
    lists = {(r[0], r[1]) for r in rs.recommend_unseen(rec, 10).select(rs.USER, rs.ITEM).collect()}
    rows = rec.interactions.select(rs.USER, rs.ITEM, rs.STRENGTH, "side").collect()
    users = {r[0] for r in rows if r["side"] == "train"}
    items = {r[1] for r in rows if r["side"] == "train"}
    wanted: dict = {}
    for user, item, strength, side in rows:
        if side == "test" and strength > 0 and user in users and item in items:
            wanted.setdefault(user, []).append((user, item) in lists)
    row = found.filter("method = 'recommender'").first()
    assert row["persons"] == len(wanted)
    assert row["hit_rate"] == pytest.approx(sum(map(any, wanted.values())) / len(wanted))
    assert row["precision"] == pytest.approx(sum(map(sum, wanted.values())) / 10 / len(wanted))
    assert row["recall"] == pytest.approx(sum(sum(h) / len(h) for h in wanted.values()) / len(wanted))

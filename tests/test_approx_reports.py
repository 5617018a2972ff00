"""Approximate reports stay within their stated error bounds on whole test tables."""

import math

import pytest

from cartwheel.plans import features, reports, sales
from tests.conftest import source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_quantiles_land_near_the_target_rank(spark, folder):
    base = source(folder)
    values = sorted(r[0] for r in features.customer_360(spark, base)
                    .select("total_monetary").dropna().collect())
    n = len(values)
    deciles = reports.spend_deciles_approx(spark, base).orderBy("quantile").collect()
    assert [round(r["quantile"], 1) for r in deciles] == [round(0.1 * i, 1) for i in range(1, 10)]
    spends = [r["spend"] for r in deciles]
    assert spends == sorted(spends)
    for r in deciles:
        target = r["quantile"] * (n - 1)
        ranks = [i for i, v in enumerate(values) if v == r["spend"]]
        assert ranks and min(abs(i - target) for i in ranks) <= max(0.001 * n, 0.5)
    whales = reports.whales_approx(spark, base).collect()
    t = whales[0]["spend_threshold"]
    ranks = [i for i, v in enumerate(values) if v == t]
    assert min(abs(i - 0.9 * (n - 1)) for i in ranks) <= max(0.001 * n, 0.5)
    c360 = features.customer_360(spark, base)
    expected = c360.filter((c360.total_monetary >= t) & (c360.recency_days > 90)).count()
    assert len(whales) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketch_order_counts_within_five_percent(spark, folder):
    base = source(folder)
    exact = {r["week_start"]: r for r in sales.revenue_trend_weekly(spark, base).collect()}
    approx = {r["week_start"]: r for r in sales.revenue_trend_weekly_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for week, r in approx.items():
        e = exact[week]
        assert r["lines"] == e["lines"]
        assert (r["revenue"] is None and e["revenue"] is None) or math.isclose(r["revenue"], e["revenue"])
        assert r["orders_approx"] >= 1
        assert abs(r["orders_approx"] - e["orders"]) <= 0.05 * e["orders"]

"""Reference SQL (DuckDB dialect) for the revenue jobs, over the raw tables by name."""

from cartwheel.plans.features_sql import TRANSACTIONS_CTE

SALES_CUTOFF = "2018-08-20 00:00:00"
TIME_BOUNDARY = "2018-06-01"


def weekly_sales_sql(iso_year: bool = False) -> str:
    year = "isoyear(ts::DATE)" if iso_year else "year(ts::DATE)"
    return f"""
WITH {TRANSACTIONS_CTE}
SELECT {year}::INTEGER AS year, weekofyear(ts::DATE)::INTEGER AS week_of_year,
       sum(price)::DOUBLE AS total_sales, count(*)::BIGINT AS total_orders,
       min(ts::DATE) AS week_start_date
FROM t WHERE ts < TIMESTAMP '{SALES_CUTOFF}'
GROUP BY 1, 2
"""


WEEKLY_SALES_SQL = weekly_sales_sql()
WEEKLY_SALES_ISO_SQL = weekly_sales_sql(iso_year=True)

SPLIT_WEEKS_BY_TIME_SQL = f"""
SELECT year, week_of_year, week_start_date,
       CASE WHEN week_start_date < DATE '{TIME_BOUNDARY}' THEN 'train' ELSE 'test' END AS side
FROM ({WEEKLY_SALES_SQL})
"""

WEEKLY_REVENUE_SPINE_SQL = f"""
WITH {TRANSACTIONS_CTE},
w AS (SELECT date_trunc('week', ts)::DATE AS week_start, sum(price) AS revenue,
             count(DISTINCT order_id) AS orders, count(*) AS lines
      FROM t WHERE ts < TIMESTAMP '{SALES_CUTOFF}' GROUP BY 1),
s AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week_start
      FROM (SELECT min(week_start) AS lo, max(week_start) AS hi FROM w))
SELECT s.week_start, coalesce(w.revenue, 0)::DOUBLE AS revenue,
       coalesce(w.orders, 0)::BIGINT AS orders, coalesce(w.lines, 0)::BIGINT AS lines
FROM s LEFT JOIN w ON w.week_start = s.week_start
"""

FORECAST_AHEAD_FEATURES_SQL = f"""
WITH spine AS ({WEEKLY_REVENUE_SPINE_SQL}),
fut AS (SELECT unnest(generate_series((hi + 7)::TIMESTAMP, (hi + 28)::TIMESTAMP, INTERVAL 7 DAY))::DATE
               AS week_start
        FROM (SELECT max(week_start) AS hi FROM spine)),
r AS (SELECT week_start, revenue AS target_revenue FROM spine
      UNION ALL SELECT week_start, NULL::DOUBLE FROM fut)
SELECT r.week_start, r.target_revenue, weekofyear(r.week_start)::INTEGER AS week_of_year,
       l.revenue AS revenue_lag, l.lines AS lines_lag
FROM r LEFT JOIN spine l ON l.week_start = r.week_start - 28
"""


def revenue_by_sql(period: str, name: str) -> str:
    return f"""
WITH {TRANSACTIONS_CTE}
SELECT {period} AS {name}, sum(price)::DOUBLE AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""


REVENUE_TREND_DAILY_SQL = revenue_by_sql("ts::DATE", "sale_date")
REVENUE_TREND_WEEKLY_SQL = revenue_by_sql("date_trunc('week', ts)::DATE", "week_start")

COMPLETE_MONTHS_SQL = f"""
WITH {TRANSACTIONS_CTE},
c AS (SELECT date_trunc('month', max(order_purchase_timestamp)::DATE + 1)::TIMESTAMP AS first_open FROM o)
SELECT date_trunc('month', ts)::DATE AS month_start, sum(price)::DOUBLE AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines
FROM t WHERE ts < (SELECT first_open FROM c) GROUP BY 1
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT sum(price)::DOUBLE AS revenue, count(DISTINCT order_id)::BIGINT AS orders,
       sum(price)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS average_order_value
FROM t
"""

ORDER_VALUE_TREND_SQL = f"""
SELECT month_start, revenue, orders, revenue / nullif(orders, 0) AS average_order_value
FROM ({COMPLETE_MONTHS_SQL})
"""

"""Reference SQL (DuckDB dialect) for the churn model's split, features and label list."""

from cartwheel.plans.features_sql import CUSTOMER_360_SQL
from cartwheel.plans.recommend_sql import bucket_sql

FEATURES = ("frequency", "total_monetary", "avg_basket_value", "total_items_bought")

SPLIT_WITH_FEATURES_SQL = f"""
SELECT c.*, ({' OR '.join(f'{f} IS NULL' for f in FEATURES)}) AS has_null_feature,
       CASE WHEN {bucket_sql('customer_id')} % 100 < 80 THEN 'train' ELSE 'test' END AS side
FROM ({CUSTOMER_360_SQL}) c
"""

SPLIT_CHURN_CUSTOMERS_SQL = f"""
SELECT customer_id, churn_risk_label, has_null_feature, side FROM ({SPLIT_WITH_FEATURES_SQL})
"""

_STATS = ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES)
_Z = ", ".join(f"CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0 END::DOUBLE AS z_{f}"
               for f in FEATURES)

CHURN_TRAINING_FEATURES_SQL = f"""
WITH r AS (SELECT * FROM ({SPLIT_WITH_FEATURES_SQL}) WHERE NOT has_null_feature),
st AS (SELECT {_STATS} FROM r WHERE side = 'train')
SELECT customer_id, side, churn_risk_label, {_Z}
FROM r, st
"""

TOP_AT_RISK_BY_LABEL_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_monetary DESC, customer_id))::INTEGER AS rank,
       customer_id, total_monetary, recency_days
FROM ({CUSTOMER_360_SQL})
WHERE churn_risk_label = 1 AND total_monetary > 100
QUALIFY rank <= 10
"""

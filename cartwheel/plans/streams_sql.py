"""Reference SQL (DuckDB dialect) for the final state of the streaming and incremental
jobs once the whole clickstream has been consumed."""

from cartwheel.plans.features_sql import interaction_matrix_sql
from cartwheel.plans.reports_sql import DEDUPED_CLICKSTREAM_SQL

CLICKSTREAM_STREAM_INGEST_SQL = DEDUPED_CLICKSTREAM_SQL

WEIGHT_SQL = ("CASE WHEN event_type = 'product_view' THEN 1 "
              "WHEN event_type = 'add_to_cart' THEN 3 ELSE 0 END")

STREAMING_INTERACTION_STRENGTH_SQL = f"""
SELECT customer_unique_id, product_id, sum({WEIGHT_SQL})::BIGINT AS interaction_strength,
       count(*)::BIGINT AS events
FROM ({DEDUPED_CLICKSTREAM_SQL})
GROUP BY customer_unique_id, product_id
"""

STREAMING_HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, event_type, count(*)::BIGINT AS events,
       count(DISTINCT customer_unique_id)::BIGINT AS persons
FROM ({DEDUPED_CLICKSTREAM_SQL})
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

INCREMENTAL_CLICKSTREAM_MERGE_SQL = f"""
SELECT *, ingested_at::DATE AS batch_date FROM ({DEDUPED_CLICKSTREAM_SQL})
"""

INTERACTION_MATRIX_INCREMENTAL_SQL = interaction_matrix_sql(DEDUPED_CLICKSTREAM_SQL)

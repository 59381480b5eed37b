"""Exact SQL reference queries for :mod:`rackrank.plans.retrieval` with the default encoder."""

from rackrank.plans.common_sql import LOG, timelines, is_valid_vector

EMBED_SEQUENCES = f"""WITH {LOG}, {timelines("log")},
recent AS (
    SELECT customer_id, lag, weights FROM log_timeline
    LEFT JOIN (FROM network_weights WHERE {is_valid_vector("weights", 32)}) USING (article_id)
    WHERE lag <= 50
),
means AS (
    SELECT customer_id, place, sum(weight::DOUBLE / lag) / sum(1 / lag) AS mean
    FROM (SELECT *, generate_subscripts(weights, 1) AS place, unnest(weights) AS weight FROM recent)
    GROUP BY 1, 2
)
SELECT * FROM (
    SELECT customer_id, count(*)::INTEGER AS history_length, count(weights)::INTEGER AS known_count
    FROM recent GROUP BY 1
) LEFT JOIN (
    SELECT customer_id, list(mean ORDER BY place) AS customer_vector FROM means GROUP BY 1
) USING (customer_id)"""

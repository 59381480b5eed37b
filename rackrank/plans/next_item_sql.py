"""SQL reference queries for :mod:`rackrank.plans.next_item`."""

from rackrank.plans.common_sql import LOG, prediction, union_all_sql, timelines
from rackrank.plans.trending_sql import TREND_LISTS


def transitions(name: str, timeline: str, max_lag: int = 3) -> str:
    """Build CTE ``name``: a transition model fitted on ``timeline(customer_id, step, article_id)``."""
    return f"""
{name}_totals AS (
    SELECT earlier.article_id AS source_id, later.article_id AS target_id, sum(6 // back) AS total
    FROM (SELECT *, unnest(range(1, {max_lag + 1})) AS back FROM {timeline}) later
    JOIN {timeline} earlier
        ON earlier.customer_id = later.customer_id AND earlier.step = later.step - back
    GROUP BY 1, 2
),
{name} AS (
    SELECT source_id, target_id, total / sum(total) OVER (PARTITION BY source_id) AS weight,
        (row_number() OVER (PARTITION BY source_id ORDER BY total DESC, target_id))::INTEGER AS rank
    FROM {name}_totals QUALIFY rank <= 100
)"""


def candidates(
    model: str, recent_sql: str, key: str = "customer_id", k: int = 12
) -> str:
    """Build a query for the top ``k`` next items given ``recent_sql(key, article_id, lag)``."""
    return f"""
SELECT {key}, (row_number() OVER (
        PARTITION BY {key} ORDER BY round(sum(weight / lag), 9) DESC, target_id
    ))::INTEGER AS rank, target_id AS article_id, sum(weight / lag) AS score
FROM ({recent_sql}) recent
JOIN (SELECT * EXCLUDE (rank) FROM {model}) ON source_id = recent.article_id
GROUP BY {key}, target_id QUALIFY rank <= {k}"""


def model_lists(log: str) -> str:
    """Build CTE ``<log>_model_lists(customer_id, model_ids)``. Requires the trend CTEs of ``log``."""
    known_log = f"{log}_seen"
    recent_sql = f"SELECT * FROM {known_log}_timeline WHERE length >= 3 AND lag <= 3"
    return f"""
{known_log} AS (
    SELECT * FROM {log} JOIN (SELECT DISTINCT customer_id FROM customers) USING (customer_id)
), {timelines(known_log)},
{known_log}_fitted AS (
    SELECT * FROM {known_log}_timeline WHERE length < 3 OR lag > greatest(1, (length - 1) // 100)
), {transitions(f"{known_log}_model", f"{known_log}_fitted")},
{log}_model_lists AS (
    SELECT customer_id,
        (best || [id FOR id IN fallback IF NOT list_contains(best, id)])[:12] AS model_ids
    FROM (
        SELECT customer_id, list(article_id ORDER BY rank) AS best,
            (FROM {log}_fallback) AS fallback
        FROM ({candidates(f"{known_log}_model", recent_sql)}) GROUP BY 1
    )
)"""


SINGLE_TARGET_METRICS = """
count(*) AS cases, avg(if(rank IS NULL, 0, 1)) AS recall_at_10,
    avg(coalesce(1 / rank, 0)) AS mrr_at_10, avg(coalesce(1 / log2(rank + 1), 0)) AS ndcg_at_10,
    avg(if(rank IS NULL, 0, 1)) AS hit_at_10, avg(if(rank IS NULL, 0, 1)) / 10 AS precision_at_10"""

FITTED_MODEL = f"{LOG}, {timelines('log')}, {transitions('model', 'log_timeline')}"

NEXT_ITEM_MODEL = f"WITH {FITTED_MODEL} SELECT * FROM model"

NEXT_ITEM_RECOMMENDATIONS = f"WITH {FITTED_MODEL}" + candidates(
    "model", "SELECT * FROM log_timeline WHERE lag <= 3"
)

NEXT_ITEM_ROLLOUT = f"""WITH RECURSIVE {FITTED_MODEL},
walks AS (
    SELECT customer_id, 0 AS step, list(article_id ORDER BY lag) AS newest_first, 0::DOUBLE AS score
    FROM log_timeline WHERE lag <= 3 GROUP BY 1
    UNION ALL
    SELECT customer_id, step + 1, [target_id] || newest_first, sum(weight / lag)
    FROM (SELECT *, unnest([1, 2, 3]) AS lag FROM walks WHERE step < 12)
    JOIN model ON source_id = newest_first[lag]
    WHERE NOT list_contains(newest_first[:step], target_id)
    GROUP BY customer_id, step, newest_first, target_id
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY round(sum(weight / lag), 9) DESC, target_id
    ) = 1
)
SELECT customer_id, step, newest_first[1] AS article_id, score FROM walks WHERE step > 0"""


def _held_out_lists(max_lag: int) -> str:
    recent_sql = f"""
SELECT held.row_no, earlier.article_id, held.step - earlier.step AS lag
FROM held JOIN log_timeline earlier USING (customer_id)
WHERE held.step - earlier.step BETWEEN 1 AND {max_lag}"""
    candidates_sql = candidates(f"lag_{max_lag}_model", recent_sql, "row_no", 10)
    return f"{transitions(f'lag_{max_lag}_model', 'train', max_lag)}, lag_{max_lag} AS ({candidates_sql})"


_SCORED = union_all_sql(
    f"""
SELECT '{candidate}' AS candidate, '{split}' AS split, {SINGLE_TARGET_METRICS}
FROM held LEFT JOIN {candidate} USING (row_no, article_id) WHERE held.lag = {lag}"""
    for candidate in ("popular", "lag_1", "lag_3")
    for split, lag in (("test", 1), ("valid", 2))
)

COMPARE_MODELS = f"""WITH {LOG}, {timelines("log")},
held AS (SELECT * FROM log_timeline WHERE (lag = 1 AND length >= 3) OR (lag = 2 AND length >= 4)),
train AS (SELECT * FROM log_timeline ANTI JOIN held USING (row_no)),
best_sellers AS (
    SELECT list(article_id ORDER BY n DESC, article_id)[:10]
    FROM (SELECT article_id, count(*) AS n FROM train WHERE step > 0 GROUP BY 1)
),
popular AS (
    SELECT row_no, generate_subscripts(ids, 1) AS rank, unnest(ids) AS article_id
    FROM (SELECT row_no, (FROM best_sellers) AS ids FROM held)
), {_held_out_lists(1)}, {_held_out_lists(3)},
scored AS ({_SCORED})
SELECT *, candidate = (
    SELECT candidate FROM scored WHERE split = 'valid'
    ORDER BY round(mrr_at_10, 12) DESC, candidate LIMIT 1
) AS selected
FROM scored"""

BLENDED_RECOMMENDATIONS = f"""{TREND_LISTS}, {model_lists("log")}
SELECT customer_id, {prediction("coalesce(model_ids, ids)")} AS prediction,
    if(model_ids IS NULL, 'trend', 'model') AS list_source
FROM log_lists FULL JOIN log_model_lists USING (customer_id)"""

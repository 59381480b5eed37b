"""Reference SQL for :mod:`rackrank.plans.backtests`."""

from itertools import product

from rackrank.plans.common_sql import LOG, union_all_sql
from rackrank.plans.next_item_sql import model_lists
from rackrank.plans.trending_sql import trend_lists, trend_steps


def held_out_week(
    weeks_back: int = 0, decay_rate: float = 0.2, min_score: int = 100
) -> str:
    """Build CTEs for a test week's ground truth (``cases``) and predictions (``earlier_lists``)."""
    test_week_end = f"(SELECT max(week_end) - {7 * weeks_back} FROM log)"
    return f"""WITH {LOG},
cases AS (
    SELECT week_end, customer_id, list(DISTINCT article_id) AS truth
    FROM log WHERE week_end = {test_week_end} GROUP BY 1, 2
),
earlier AS (SELECT * FROM log WHERE week_end < {test_week_end}),
{trend_steps("earlier", decay_rate, min_score)}, {trend_lists("earlier", "cases")}"""


def _hits(ids_expr: str = "ids", k: int = 12, lists: str = "earlier_lists") -> str:
    truth_ranks = f"[list_position(({ids_expr})[:{k}], id) FOR id IN truth]"
    return f"""(
    SELECT *, list_sort([place FOR place IN {truth_ranks} IF place > 0]) AS hits
    FROM {lists} JOIN cases USING (customer_id)
)"""


_MAP = """avg(
    coalesce(list_sum([n / hits[n] FOR n IN range(1, len(hits) + 1)]), 0) / least(12, len(truth))
) AS map_at_12"""
_HIT = "avg(sign(len(hits))) AS hit_at_12"

MAP_AT_K = f"{held_out_week()} SELECT count(*) AS cases, {_MAP} FROM {_hits()}"

RANKING_METRICS = f"""{held_out_week()}
SELECT count(*) AS cases, avg(len(hits) / len(truth)) AS recall_at_10,
    avg(coalesce(1 / hits[1], 0)) AS mrr_at_10,
    avg(
        coalesce(list_sum([1 / log2(place + 1) FOR place IN hits]), 0)
        / list_sum([1 / log2(place + 2) FOR place IN range(least(10, len(truth)))])
    ) AS ndcg_at_10,
    avg(sign(len(hits))) AS hit_at_10, avg(len(hits) / 10) AS precision_at_10
FROM {_hits(k=10)}"""

ROLLING_BACKTEST = union_all_sql(
    f"{held_out_week(weeks_back)} SELECT week_end, count(*) AS cases, {_MAP} FROM {_hits()} GROUP BY 1"
    for weeks_back in range(4)
)

_GRID = union_all_sql(
    f"""{held_out_week(0, rate_percent / 100, min_score)}
SELECT {rate_percent} AS rate_percent, {min_score} AS min_score, {_MAP} FROM {_hits()}"""
    for rate_percent, min_score in product((10, 20, 40), (100, 1000, 10000))
)

DECAY_GRID_SEARCH = f"""
SELECT *, row_number() OVER (ORDER BY round(map_at_12, 9) DESC, rate_percent, min_score) = 1
    AS selected
FROM ({_GRID})"""

SEGMENT_BACKTEST = f"""{held_out_week()}
SELECT CASE WHEN n IS NULL THEN 'new' WHEN n < 10 THEN 'light' WHEN n < 100 THEN 'regular'
    ELSE 'heavy' END AS segment, count(*) AS cases, {_MAP}, {_HIT}
FROM {_hits()}
LEFT JOIN (SELECT customer_id, count(*) AS n FROM earlier GROUP BY 1) USING (customer_id)
GROUP BY 1"""

_JOINED_LISTS = "earlier_lists LEFT JOIN earlier_model_lists USING (customer_id)"
_STRATEGIES = {
    "fallback": "fallback",
    "trend": "ids",
    "blend": "coalesce(model_ids, ids)",
}

BLEND_BACKTEST = f"{held_out_week()}, {model_lists('earlier')} " + union_all_sql(
    f"SELECT '{name}' AS strategy, count(*) AS cases, {_MAP}, {_HIT} "
    f"FROM {_hits(ids_expr, lists=_JOINED_LISTS)}"
    for name, ids_expr in _STRATEGIES.items()
)

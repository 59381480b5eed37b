"""Plain SQL equivalents of the queries in :mod:`rackrank.plans.trending`."""

from rackrank.plans.common_sql import LATEST_PROFILES, LOG, AUDIENCE_MEMBERS, prediction


def decay(days: str, rate: float = 0.2) -> str:
    """Return the SQL expression for the time-decay weight of a purchase that is ``days`` old."""
    return f"greatest(0, 25000 / sqrt({days}) + 150000 * exp(-{rate}::DOUBLE * {days}) - 1000)"


def trend_steps(table: str, rate: float = 0.2, min_score: int = 100) -> str:
    """Build the trend recommender's CTEs over ``table``, each prefixed with ``<table>_``."""
    return f"""
{table}_weekly AS (SELECT week_end, article_id, count(*) AS units FROM {table} GROUP BY 1, 2),
{table}_trend AS (
    SELECT f.article_id, f.units AS final_units, count(*) AS weeks_sold,
        f.units * count(*) AS trend_score,
        row_number() OVER (ORDER BY f.units * count(*) DESC, f.article_id) AS rank
    FROM {table}_weekly f JOIN {table}_weekly w USING (article_id)
    WHERE f.week_end = (SELECT max(week_end) FROM {table})
    GROUP BY f.article_id, f.units
),
{table}_scores AS (
    SELECT customer_id, article_id,
        round(sum(final_units / units * {decay("days", rate)}), 6) AS score
    FROM (SELECT *, greatest(1, max(t_dat) OVER () - t_dat) AS days FROM {table})
    JOIN {table}_weekly USING (week_end, article_id)
    JOIN {table}_trend USING (article_id)
    GROUP BY 1, 2 HAVING max({decay("days", rate)}) > 0
),
{table}_own AS (
    SELECT customer_id, list(article_id ORDER BY score DESC, article_id)[:12] AS own
    FROM {table}_scores WHERE score > {min_score} GROUP BY 1
),
{table}_fallback AS (
    SELECT coalesce(list(article_id ORDER BY rank), []) AS fallback
    FROM {table}_trend WHERE rank <= 12
)"""


def trend_lists(table: str, audience: str) -> str:
    """Build the ``<table>_lists`` CTE: ``own``, ``fallback`` and final ``ids`` per customer."""
    return f"""
{table}_lists AS (
    SELECT customer_id, coalesce(own, []) AS own, (FROM {table}_fallback) AS fallback,
        (coalesce(own, []) || (FROM {table}_fallback))[:12] AS ids
    FROM {audience} LEFT JOIN {table}_own USING (customer_id)
)"""


TREND = f"WITH {LOG}, {trend_steps('log')}"
TREND_LISTS = f"{TREND}, {AUDIENCE_MEMBERS}, {trend_lists('log', 'members')}"

TRENDING_RECOMMENDATIONS = f"""{TREND_LISTS}
SELECT customer_id, {prediction("ids")} AS prediction FROM log_lists"""

WEEKLY_SALES = f"""{TREND}
SELECT week_end, article_id, units, coalesce(final_units, 0) / units AS quotient
FROM log_weekly LEFT JOIN log_trend USING (article_id)"""

TREND_SCORE = f"{TREND} SELECT *, rank <= 12 AS in_fallback FROM log_trend"

TRENDING_TOP_N = f"""{TREND}
SELECT rank::INTEGER AS rank, article_id, trend_score FROM log_trend WHERE rank <= 12"""

REPURCHASE_SCORE = f"{TREND} SELECT * FROM log_scores"

REPURCHASE_SHORTLIST = f"""{TREND}
SELECT *, (dense_rank() OVER (PARTITION BY customer_id ORDER BY score DESC))::INTEGER AS score_rank
FROM log_scores WHERE score > 100 QUALIFY score_rank <= 12"""

DISTINCT_TRENDING_LISTS = f"""{TREND_LISTS},
filled AS (
    SELECT customer_id, len(own) AS own_size,
        (own || [id FOR id IN fallback IF NOT list_contains(own, id)])[:12] AS ids
    FROM log_lists
),
places AS (
    SELECT customer_id, own_size, generate_subscripts(ids, 1) AS rank, unnest(ids) AS article_id
    FROM filled
)
SELECT customer_id, rank::INTEGER AS rank, article_id,
    if(rank <= own_size, 'own', 'fallback') AS origin, if(rank <= own_size, score, NULL) AS score
FROM places LEFT JOIN log_scores USING (customer_id, article_id)"""

WEEKLY_TRENDING_HISTORY = f"""{TREND},
scored AS (
    SELECT *, units * count(*) OVER (PARTITION BY article_id ORDER BY week_end) AS trend_score
    FROM log_weekly
)
SELECT week_end, (row_number() OVER (
        PARTITION BY week_end ORDER BY trend_score DESC, article_id
    ))::INTEGER AS rank, article_id, trend_score
FROM scored QUALIFY rank <= 12"""

AGE_BAND_TRENDING = f"""WITH {LOG}, {LATEST_PROFILES},
scored AS (
    SELECT if(isfinite(age) AND age >= 0 AND age < 120, floor(age / 10) * 10, -1)::INTEGER
            AS age_band, article_id,
        count(*) FILTER (week_end = (SELECT max(week_end) FROM log)) * count(DISTINCT week_end)
            AS trend_score
    FROM log LEFT JOIN latest_profiles USING (customer_id) GROUP BY 1, 2
)
SELECT age_band, (row_number() OVER (
        PARTITION BY age_band ORDER BY trend_score DESC, article_id
    ))::INTEGER AS rank, article_id, trend_score
FROM scored WHERE trend_score > 0 QUALIFY rank <= 12"""

RECOMMENDATION_EXPOSURE = f"""{TREND_LISTS},
slots AS (
    SELECT customer_id, generate_subscripts(ids, 1) AS place, unnest(ids) AS article_id
    FROM log_lists
)
SELECT article_id, count(row_no) > 0 AS in_catalog, count(DISTINCT customer_id) AS list_count,
    count(place) AS slot_count, count(*) FILTER (place = 1) AS first_count,
    count(DISTINCT customer_id) / nullif((SELECT count(*) FROM members), 0) AS reach
FROM articles FULL JOIN slots USING (article_id) GROUP BY 1"""

VALIDATE_SUBMISSION = f"""{TREND_LISTS},
faults AS (
    SELECT customer_id, count(*) FILTER (article_id >= 1e10) AS malformed,
        count(*) FILTER (article_id < 1e10 AND row_no IS NULL) AS unlisted
    FROM (SELECT customer_id, unnest(ids) AS article_id FROM log_lists)
    LEFT JOIN articles USING (article_id) GROUP BY 1
)
SELECT customer_id, len(ids)::INTEGER AS entry_count,
    (len(ids) - len(list_distinct(ids)))::INTEGER AS repeat_count,
    coalesce(malformed, 0)::INTEGER AS malformed_count,
    coalesce(unlisted, 0)::INTEGER AS unlisted_count,
    entry_count = 12 AND repeat_count + malformed_count + unlisted_count = 0 AS is_clean
FROM log_lists LEFT JOIN faults USING (customer_id)"""

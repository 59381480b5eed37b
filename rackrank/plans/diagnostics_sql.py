"""Reference SQL for :mod:`rackrank.plans.diagnostics`."""

from rackrank.plans.common_sql import LOG
from rackrank.plans.trending_sql import (
    TREND,
    TREND_LISTS,
    decay,
    trend_lists,
    trend_steps,
)

PURCHASE_WORTH = f"""{TREND}
SELECT row_no, customer_id, article_id, week_end, days,
    final_units / units AS quotient, {decay("days")} AS decay_weight,
    quotient * decay_weight AS worth
FROM (SELECT *, greatest(1, max(t_dat) OVER () - t_dat)::INTEGER AS days FROM log)
JOIN log_weekly USING (week_end, article_id) JOIN log_trend USING (article_id)"""

REPURCHASE_GAPS = f"""WITH {LOG}
SELECT gap_days, count(*) AS repurchases, {decay("gap_days")} AS decay_weight
FROM (
    SELECT (t_dat - lag(t_dat) OVER (PARTITION BY customer_id, article_id ORDER BY t_dat))::INTEGER
        AS gap_days
    FROM log
) WHERE gap_days > 0 GROUP BY 1"""

LIST_CHURN = f"""{TREND_LISTS},
earlier AS (SELECT * FROM log WHERE week_end < (SELECT max(week_end) FROM log)),
{trend_steps("earlier")}, {trend_lists("earlier", "members")}
SELECT len([id FOR id IN list_distinct(fresh.ids) IF NOT list_contains(shown.ids, id)])::INTEGER
    AS new_articles, count(*) AS customers
FROM log_lists fresh JOIN earlier_lists shown USING (customer_id) GROUP BY 1"""

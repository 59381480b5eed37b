"""DuckDB reference queries for each stream's expected output once all input has been processed."""

from rackrank.plans.common_sql import (
    INDEXED_CUSTOMERS,
    LOG,
    AUDIENCE_MEMBERS,
    timelines,
)
from rackrank.plans.embedding_sql import IMAGE_VECTORS
from rackrank.plans.incremental_sql import POS_LINES
from rackrank.plans.next_item_sql import FITTED_MODEL, candidates
from rackrank.plans.transactions_sql import EPOCH_SECONDS, SCALED_PRICE
from rackrank.plans.trending_sql import TRENDING_TOP_N, trend_lists, trend_steps

STREAM_WEEKLY_SALES = f"""WITH {LOG}
SELECT week_end, article_id, count(*) AS units FROM log GROUP BY 1, 2"""

STREAM_TRENDING_TOP = TRENDING_TOP_N

STREAM_LIST_HITS = f"""WITH {LOG}, {AUDIENCE_MEMBERS},
earlier AS (SELECT * FROM log WHERE week_end < (SELECT max(week_end) FROM log)),
{trend_steps("earlier")}, {trend_lists("earlier", "members")}
SELECT t_dat, count(*) AS purchase_count,
    count(*) FILTER (list_contains(ids, article_id)) AS listed_count,
    listed_count / purchase_count AS hit_rate
FROM log JOIN earlier_lists USING (customer_id)
WHERE week_end = (SELECT max(week_end) FROM log) GROUP BY 1"""

STREAM_INGEST_PURCHASES = f"""WITH {POS_LINES}
SELECT file_name, count(t_dat) AS valid_lines, count(reason) AS rejected_lines,
    count(*) FILTER (t_dat < make_timestamp(epoch_us(checked_lines.exported_at))::DATE)
        AS late_lines,
    min(t_dat) AS first_date, max(t_dat) AS last_date
FROM checked_lines LEFT JOIN valid_lines USING (file_name, line_no) GROUP BY 1"""

STREAM_PREPARE_TRANSACTIONS = f"""WITH {POS_LINES}, {INDEXED_CUSTOMERS}
SELECT file_name, line_no, {EPOCH_SECONDS} AS epoch_seconds, customer_ordinal, article_id,
    {SCALED_PRICE} AS price, 1::DOUBLE AS interaction
FROM valid_lines JOIN dictionary USING (customer_id)"""

STREAM_EMBED_IMAGES = f"""WITH {IMAGE_VECTORS}
SELECT article_id, octet_length(image_bytes) AS byte_count, features AS image_features
FROM photos JOIN photo_vectors USING (article_id)"""

STREAM_CUSTOMER_HISTORIES = f"""WITH {LOG}, {timelines("log")}
SELECT customer_id, list(article_id ORDER BY step) FILTER (lag <= 50) AS history,
    count(*) AS purchase_count, max(t_dat) AS last_date
FROM log_timeline GROUP BY 1"""

STREAM_NEXT_ITEM_LISTS = f"""WITH {FITTED_MODEL}, {POS_LINES},
entries AS (
    SELECT customer_id, article_id, t_dat, 0 AS source, '' AS file_name, row_no AS place FROM log
    UNION ALL SELECT customer_id, article_id, t_dat, 1, file_name, line_no FROM valid_lines
),
latest AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY t_dat DESC, source DESC, file_name DESC, place DESC
    ) AS lag
    FROM entries QUALIFY lag <= 3
),
lists AS (
    SELECT customer_id, list(article_id ORDER BY rank) AS ids
    FROM ({candidates("model", "FROM latest")}) GROUP BY 1
)
SELECT customer_id, line_count, coalesce(ids, []) AS article_ids
FROM (SELECT customer_id, count(*) AS line_count FROM valid_lines GROUP BY 1)
LEFT JOIN lists USING (customer_id)"""

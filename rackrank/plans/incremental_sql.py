"""SQL reference queries for :mod:`rackrank.plans.incremental`."""

from rackrank.plans.common_sql import LOG
from rackrank.plans.trending_sql import trend_steps

_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5) + "$"
_FIELDS = ", ".join(
    f"regexp_extract(raw_line, '{_RECORD_PATTERN}', {n})" for n in range(1, 6)
)

POS_LINES = rf"""
split_lines AS (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN [{_FIELDS}]
    ] AS fields
    FROM (SELECT DISTINCT * FROM purchase_feed WHERE line_no != 0)
),
checked_lines AS (
    SELECT *, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(raw_line, '{_RECORD_PATTERN}') THEN 'fields'
        WHEN NOT regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\d') OR fields[1] < '0001'
            OR try_cast(fields[1] AS DATE) IS NULL THEN 't_dat'
        WHEN NOT regexp_full_match(right(fields[2], 16), '[0-9a-fA-F]{{16}}') THEN 'customer_id'
        WHEN NOT regexp_full_match(fields[3], '\d{{1,18}}') THEN 'article_id'
        WHEN NOT regexp_full_match(fields[4], '(-?\d+(\.\d+)?)?') THEN 'price' END AS reason
    FROM split_lines
),
valid_lines AS (
    SELECT file_name, line_no, exported_at, try_cast(fields[1] AS DATE) AS t_dat,
        fields[2] AS customer_id, try_cast(fields[3] AS BIGINT) AS article_id,
        try_cast(fields[4] AS DOUBLE) AS price, nullif(fields[5], '') AS sales_channel
    FROM checked_lines WHERE reason IS NULL
)"""

INGEST_PURCHASE_CSV = (
    f"WITH {POS_LINES} SELECT * EXCLUDE (exported_at) FROM valid_lines"
)

PURCHASE_CSV_REJECTS = f"""WITH {POS_LINES}
SELECT file_name, line_no, reason, raw_line FROM checked_lines WHERE reason IS NOT NULL"""

MERGE_LATE_WEEKLY_SALES = f"""WITH {LOG}, {POS_LINES}
SELECT t_dat + CAST((9 - dayofweek(t_dat)) % 7 AS INTEGER) AS week_end, article_id,
    count(*) AS units, count(*) FILTER (added) AS added_units
FROM (
    SELECT t_dat, article_id, false AS added FROM log
    UNION ALL SELECT t_dat, article_id, true FROM valid_lines
) GROUP BY 1, 2"""

OVERRIDE_MERGE = f"""WITH {LOG},
earlier AS (SELECT * FROM log WHERE week_end < (SELECT max(week_end) FROM log)),
{trend_steps("log")}, {trend_steps("earlier")}
SELECT customer_id, coalesce(fresh.own, stored.own) AS article_ids, CASE
    WHEN stored.own IS NULL THEN 'inserted' WHEN fresh.own IS NULL THEN 'kept'
    WHEN fresh.own = stored.own THEN 'unchanged' ELSE 'replaced' END AS outcome
FROM earlier_own AS stored FULL JOIN log_own AS fresh USING (customer_id)"""

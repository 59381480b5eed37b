"""SQL reference queries for :mod:`rackrank.plans.training_data`."""

from rackrank.plans.common_sql import LOG, union_all_sql, timelines

EXAMPLES = f"""WITH {LOG}, {timelines("log")},
examples AS (
    SELECT *, article_id AS target_id, list(article_id) OVER (
        PARTITION BY customer_id ORDER BY step ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING
    ) AS history
    FROM log_timeline QUALIFY step > 0
)"""

SEQUENCE_EXAMPLES = (
    f"{EXAMPLES} SELECT row_no, customer_id, step, history, target_id FROM examples"
)

TEMPORAL_RATIO_SPLIT = f"""{EXAMPLES}
SELECT row_no, customer_id, target_id,
    if(length >= 3 AND lag <= greatest(1, (length - 1) // 100), 'test', 'train') AS split
FROM examples"""

LEAVE_LAST_OUT_SPLIT = f"""{EXAMPLES}
SELECT row_no, customer_id, target_id, CASE WHEN lag = 1 AND length >= 3 THEN 'test'
    WHEN lag = 2 AND length >= 4 THEN 'valid' ELSE 'train' END AS split
FROM examples"""

LATEST_TEST_EXAMPLE = f"""{EXAMPLES}
SELECT customer_id, row_no, t_dat, target_id, history FROM examples WHERE lag = 1 AND length >= 3"""

CUSTOMER_SAMPLE = f"""WITH {LOG}
SELECT row_no, t_dat, customer_id, article_id FROM log WHERE sha256(customer_id) < '1a'"""

MODEL_VOCABULARY = f"WITH {LOG} " + union_all_sql(f"""
SELECT '{id_col}' AS field, {id_col}::VARCHAR AS token,
    row_number() OVER (ORDER BY min(row_no)) AS ordinal, count(*) AS purchase_count
FROM log GROUP BY {id_col}""" for id_col in ("customer_id", "article_id"))

# Each iteration records its input row count; the result is the iteration that removes no rows.
ACTIVITY_FILTER = f"""WITH RECURSIVE {LOG},
passes AS (
    SELECT row_no, t_dat, customer_id, article_id, -1::BIGINT AS rows_before FROM log
    UNION ALL
    SELECT row_no, t_dat, customer_id, article_id, count(*) OVER () FROM passes
    QUALIFY count(*) OVER () != rows_before
        AND count(*) OVER (PARTITION BY customer_id) >= 10
        AND count(*) OVER (PARTITION BY article_id) >= 10
)
SELECT row_no, t_dat, customer_id, article_id FROM passes
QUALIFY count(*) OVER (PARTITION BY rows_before) = rows_before"""

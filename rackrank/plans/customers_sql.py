"""Reference SQL for :mod:`rackrank.plans.customers`."""

from rackrank.plans.common_sql import INDEXED_CUSTOMERS

CODES = """
cleaned AS (
    SELECT row_no, column_name, CASE
        WHEN category = '' THEN 'NONE'
        WHEN category IN ('nan', 'NaN') AND column_name NOT IN ('fn', 'active') THEN 'NONE'
        WHEN category = 'None' AND column_name = 'fashion_news_frequency' THEN 'NONE'
        ELSE category END AS category
    FROM customers UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (fn, active, club_member_status, fashion_news_frequency)
    )
),
codes AS (
    SELECT row_no, column_name, if(
        category IS NULL, 0,
        dense_rank() OVER (PARTITION BY column_name ORDER BY category NULLS LAST)
    )::INTEGER - 1 AS code
    FROM cleaned
)"""

PREPARE_CUSTOMERS = f"""WITH {INDEXED_CUSTOMERS}
SELECT row_index, customer_ordinal, club_member_status, fashion_news_frequency,
    if(high = low, 0, (coalesce(age, mean) - low) / (high - low)) AS age
FROM (
    SELECT *, min(age) OVER () AS low, max(age) OVER () AS high, avg(age) OVER () AS mean
    FROM indexed_customers
) JOIN dictionary USING (customer_id)"""

MEAN_IMPUTE = f"""WITH {INDEXED_CUSTOMERS}
SELECT row_no, customer_id, coalesce(c.age, avg(c.age) OVER ()) AS age, c.age IS NULL AS imputed
FROM indexed_customers c"""

CATEGORY_CODES = f"""WITH {CODES}
SELECT row_no, max(code) FILTER (column_name = 'fn') AS fn_code,
    max(code) FILTER (column_name = 'active') AS active_code,
    max(code) FILTER (column_name = 'club_member_status') AS status_code,
    max(code) FILTER (column_name = 'fashion_news_frequency') AS frequency_code
FROM codes GROUP BY 1"""

ONE_HOT = f"""WITH {INDEXED_CUSTOMERS},
named AS (
    SELECT row_no, [
        'club_member_status_' || club_member_status,
        'fashion_news_frequency_' || fashion_news_frequency
    ] AS hot_names
    FROM indexed_customers
),
levels AS (
    SELECT list(DISTINCT name ORDER BY name) FROM (SELECT unnest(hot_names) AS name FROM named)
)
SELECT row_no, [list_contains(hot_names, name)::INTEGER FOR name IN every] AS indicators, hot_names
FROM (SELECT *, (FROM levels) AS every FROM named)"""

HEX_KEY = """
WITH ids AS (
    SELECT customer_id FROM customers UNION SELECT customer_id FROM purchases
    UNION SELECT customer_id FROM audience
),
unsigned AS (
    SELECT customer_id, CASE WHEN regexp_full_match(right(customer_id, 16), '[0-9a-fA-F]+')
        THEN ('0x' || right(customer_id, 16))::UBIGINT::HUGEINT END AS number
    FROM ids WHERE customer_id IS NOT NULL
)
SELECT customer_id, (number - (number >> 63) * (1::HUGEINT << 64))::BIGINT AS compact_key,
    count(number) OVER (PARTITION BY number) AS ids_with_key
FROM unsigned"""

EXTEND_CUSTOMER_DICTIONARY = f"""WITH {INDEXED_CUSTOMERS}
SELECT *, false AS is_new FROM dictionary
UNION ALL
SELECT customer_id,
    (SELECT count(*) FROM customers) - 1 + row_number() OVER (ORDER BY min(row_no)), true
FROM purchases ANTI JOIN dictionary USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

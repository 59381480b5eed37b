"""SQL reference queries for :mod:`rackrank.plans.profiling`."""

from itertools import pairwise

from rackrank.plans.common_sql import LATEST_PROFILES, LOG, union_all_sql
from rackrank.plans.customers_sql import CODES
from rackrank.sources.schemas import ARTICLE_ATTRIBUTES, TABLES


def _column_profile(table: str, column: str, data_type: str) -> str:
    value = f"if(isnan({column}), NULL, {column})" if data_type == "double" else column
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
    count(*) AS row_count, {len(TABLES[table])} AS column_count,
    count(*) - count({value}) AS null_count,
    (SELECT count(*) FROM (SELECT DISTINCT {value} FROM {table})) AS distinct_count
FROM {table}"""


def _summary(table: str, column: str, measure: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS known_count,
    count(*) - count(x) AS missing_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value
FROM (SELECT if(isfinite({measure}), {measure}, NULL) AS x FROM {table})"""


def _dependency(left: str, right: str) -> str:
    def count_conflicts(determinant: str, dependent: str) -> str:
        return f"""(SELECT count(*) FROM (
    SELECT 1 FROM articles WHERE {determinant} IS NOT NULL GROUP BY {determinant} HAVING count(DISTINCT {dependent}) > 1
))"""

    return f"""
SELECT '{left}' AS left_column, '{right}' AS right_column,
    {count_conflicts(left, right)} AS left_conflicts, {count_conflicts(right, left)} AS right_conflicts"""


def _audit(table: str, column: str, parent: str) -> str:
    is_unknown = (
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})"
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_rows, count(*) FILTER (unlisted) AS unknown_rows,
    count(DISTINCT {column}) FILTER (unlisted) AS unknown_ids
FROM (SELECT {column}, {is_unknown} AS unlisted FROM {table})"""


PROFILE_TABLES = union_all_sql(
    _column_profile(table, column, data_type)
    for table in ("customers", "articles", "purchases")
    for column, data_type in TABLES[table].items()
)

TABLE_SHAPE = (
    f"SELECT DISTINCT table_name, row_count, column_count FROM ({PROFILE_TABLES})"
)

NULL_COUNTS = f"""
SELECT table_name, column_name, null_count FROM ({PROFILE_TABLES}) WHERE null_count > 0"""

LOW_CARDINALITY_COLUMNS = f"""
SELECT table_name, column_name, distinct_count FROM ({PROFILE_TABLES})
WHERE table_name != 'purchases' AND distinct_count <= 20"""

HIGH_CARDINALITY_COLUMNS = f"""
SELECT table_name, column_name, distinct_count, distinct_count / row_count AS distinct_ratio
FROM ({PROFILE_TABLES})
WHERE table_name != 'purchases' AND row_count > 0 AND 4 * distinct_count >= row_count"""

CUSTOMER_FIELDS = """
SELECT row_no, column_name, category FROM customers UNPIVOT INCLUDE NULLS (
    category FOR column_name IN (fn, active, club_member_status, fashion_news_frequency)
)"""

DISTINCT_VALUES = f"""
SELECT column_name, category, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM customers) AS row_share
FROM ({CUSTOMER_FIELDS}) GROUP BY 1, 2"""

COLUMN_STATS = union_all_sql(
    [
        _summary("customers", "age", "age"),
        _summary("purchases", "price", "price"),
        _summary("purchases", "t_dat", "(t_dat - DATE '1970-01-01')::DOUBLE"),
    ]
)

CORR_MATRIX = f"""WITH {CODES},
variables AS (
    SELECT row_no, column_name, code::DOUBLE AS x FROM codes
    UNION ALL SELECT row_no, 'age', age FROM customers WHERE isfinite(age)
),
measured AS (
    SELECT a.column_name AS left_column, b.column_name AS right_column, count(*) AS n,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM variables a JOIN variables b USING (row_no) GROUP BY 1, 2
),
fields AS (SELECT ['fn', 'active', 'club_member_status', 'fashion_news_frequency', 'age'] AS every),
pairs AS (
    SELECT left_column, unnest(every) AS right_column
    FROM (SELECT every, unnest(every) AS left_column FROM fields)
)
SELECT left_column, right_column, coalesce(n, 0) AS pair_count, correlation
FROM pairs LEFT JOIN measured USING (left_column, right_column)"""

CORRELATED_COLUMNS = f"""
SELECT left_column, right_column, correlation FROM ({CORR_MATRIX})
WHERE left_column < right_column AND abs(correlation) > 0.95"""

CROSSTAB = f"""WITH {LATEST_PROFILES},
bought AS (
    SELECT club_member_status, index_name, count(*) OVER () AS grand_total
    FROM purchases JOIN latest_profiles USING (customer_id) JOIN articles USING (article_id)
    WHERE club_member_status IS NOT NULL AND index_name IS NOT NULL
)
SELECT club_member_status, index_name, coalesce(cell.n, 0) AS observed,
    statuses.n * indexes.n / grand_total AS expected
FROM (SELECT club_member_status, grand_total, count(*) AS n FROM bought GROUP BY 1, 2) statuses
JOIN (SELECT index_name, grand_total, count(*) AS n FROM bought GROUP BY 1, 2) indexes
    USING (grand_total)
LEFT JOIN (SELECT club_member_status, index_name, count(*) AS n FROM bought GROUP BY 1, 2) cell
    USING (club_member_status, index_name)"""

# Requires fields(row_no, column_name, category). Builds full contingency tables, with empty cells.
INDEPENDENCE_TESTS = """
cells AS (
    SELECT a.column_name AS left_column, b.column_name AS right_column,
        a.category AS x, b.category AS y, count(*) AS observed
    FROM fields a JOIN fields b ON a.row_no = b.row_no AND a.column_name < b.column_name
    GROUP BY ALL
),
lefts AS (
    SELECT left_column, right_column, x, sum(observed) AS x_total,
        sum(sum(observed)) OVER pair AS n, count(*) OVER pair AS r
    FROM cells GROUP BY 1, 2, 3 WINDOW pair AS (PARTITION BY left_column, right_column)
),
rights AS (
    SELECT left_column, right_column, y, sum(observed) AS y_total,
        count(*) OVER (PARTITION BY left_column, right_column) AS k
    FROM cells GROUP BY 1, 2, 3
),
grid AS (
    SELECT left_column, right_column, n, r, k, x_total * y_total / n AS expected,
        abs(coalesce(observed, 0) - expected) AS gap
    FROM lefts JOIN rights USING (left_column, right_column)
    LEFT JOIN cells USING (left_column, right_column, x, y)
),
tests AS (
    SELECT left_column, right_column, n::BIGINT AS n, r, k,
        sum(pow(if(r = 2 AND k = 2, greatest(gap - 0.5, 0), gap), 2) / expected) AS chi2
    FROM grid GROUP BY ALL
)"""

CHI_SQUARE = f"""
WITH fields AS (
    SELECT row_no, column_name, coalesce(nullif(category, ''), 'NONE') AS category
    FROM ({CUSTOMER_FIELDS})
), {INDEPENDENCE_TESTS}
SELECT left_column, right_column, n AS row_count, (r - 1) * (k - 1) AS dof, chi2 FROM tests"""

_NAMES = [
    name
    for name in ARTICLE_ATTRIBUTES
    if name.endswith("_name") and name != "prod_name"
]

CRAMERS_V = f"""
WITH fields AS (
    SELECT row_no, column_name, category
    FROM articles UNPIVOT (category FOR column_name IN ({", ".join(_NAMES)}))
), {INDEPENDENCE_TESTS},
attributes AS (SELECT unnest({_NAMES}) AS name),
pairs AS (
    SELECT a.name AS left_column, b.name AS right_column
    FROM attributes a JOIN attributes b ON a.name < b.name
)
SELECT left_column, right_column, coalesce(n, 0) AS pair_count,
    CASE WHEN least(r, k) >= 2 AND greatest(r, k) < n THEN sqrt(
        greatest(0, chi2 / n - (r - 1) * (k - 1) / (n - 1))
        / (least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1)) - 1)
    ) END AS cramers_v
FROM pairs LEFT JOIN tests USING (left_column, right_column)"""

_DEPENDENCIES = [
    *(pair for pair in pairwise(ARTICLE_ATTRIBUTES) if not pair[0].endswith("_name")),
    ("product_type_name", "product_group_name"),
    ("index_name", "index_group_name"),
    ("department_name", "garment_group_name"),
    ("product_type_name", "department_name"),
]

DEPENDENT_COLUMNS = f"""
SELECT *, CASE WHEN left_conflicts = 0 AND right_conflicts = 0 THEN 'one_to_one'
    WHEN left_conflicts = 0 THEN 'many_to_one' WHEN right_conflicts = 0 THEN 'one_to_many'
    ELSE 'many_to_many' END AS relation
FROM ({union_all_sql(_dependency(*pair) for pair in _DEPENDENCIES)})"""

UNKNOWN_ID_AUDIT = union_all_sql(
    [
        _audit("purchases", "customer_id", "customers"),
        _audit("audience", "customer_id", "customers"),
        _audit("purchases", "article_id", "articles"),
        _audit("article_vectors", "article_id", "articles"),
        _audit("network_weights", "article_id", "articles"),
    ]
)

INTERACTION_STATS = f"""WITH {LOG}
SELECT count(DISTINCT customer_id) AS customer_count, count(DISTINCT article_id) AS article_count,
    count(*) AS purchase_count, count(DISTINCT (customer_id, article_id)) AS pair_count,
    purchase_count / nullif(customer_count, 0) AS per_customer,
    purchase_count / nullif(article_count, 0) AS per_article,
    1 - purchase_count / nullif(customer_count * article_count, 0) AS sparsity
FROM log"""

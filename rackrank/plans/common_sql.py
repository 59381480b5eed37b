"""CTEs and SQL helpers shared by the reference queries."""

LOG = """
log AS (
    SELECT *, t_dat + CAST((9 - dayofweek(t_dat)) % 7 AS INTEGER) AS week_end
    FROM purchases
    WHERE t_dat IS NOT NULL AND customer_id IS NOT NULL AND article_id IS NOT NULL
)"""

INDEXED_CUSTOMERS = """
indexed_customers AS (
    SELECT row_no, customer_id, row_number() OVER (ORDER BY row_no) - 1 AS row_index,
        CASE WHEN coalesce(club_member_status, '') IN ('', 'nan', 'NaN') THEN 'NONE'
            ELSE club_member_status END AS club_member_status,
        CASE WHEN coalesce(fashion_news_frequency, '') IN ('', 'nan', 'NaN', 'None') THEN 'NONE'
            ELSE fashion_news_frequency END AS fashion_news_frequency,
        CASE WHEN isfinite(age) THEN age END AS age
    FROM customers
),
dictionary AS (
    SELECT customer_id, max(row_index) AS customer_ordinal FROM indexed_customers GROUP BY 1
)"""

LATEST_PROFILES = """
latest_profiles AS (
    SELECT DISTINCT ON (customer_id) * FROM customers ORDER BY row_no DESC
)"""

AUDIENCE_MEMBERS = "members AS (SELECT DISTINCT customer_id FROM audience WHERE customer_id IS NOT NULL)"


def padded(article_id: str) -> str:
    """Return SQL that zero-pads an article id to 10 digits."""
    return f"printf('%010d', {article_id})"


def prediction(article_ids: str) -> str:
    """Return SQL that formats a list of article ids as a space-separated string of padded ids."""
    return (
        f"coalesce(array_to_string([{padded('id')} FOR id IN {article_ids}], ' '), '')"
    )


def timelines(log: str) -> str:
    """Build the ``<log>_timeline`` CTE, adding per-customer ``step``, ``length`` and ``lag``."""
    return f"""
{log}_timeline AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t_dat, row_no) - 1 AS step,
        count(*) OVER (PARTITION BY customer_id) AS length,
        row_number() OVER (PARTITION BY customer_id ORDER BY t_dat DESC, row_no DESC) AS lag
    FROM {log}
)"""


def is_valid_vector(vector: str, width: int) -> str:
    """Return a SQL predicate checking that ``vector`` has exactly ``width`` values, all finite."""
    finite_count = f"len([x FOR x IN {vector} IF isfinite(x)])"
    return f"coalesce(len({vector}) = {width} AND {finite_count} = {width}, false)"


def union_all_sql(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)

"""Reference SQL for the :mod:`rackrank.plans.age_models` jobs that do not need a solver."""

from rackrank.plans.common_sql import INDEXED_CUSTOMERS

KFOLD_ASSIGN = """
SELECT row_no, row_number() OVER in_file - 1 AS row_index,
    (ntile(10) OVER in_file - 1)::INTEGER AS fold_of_10,
    (ntile(100) OVER in_file - 1)::INTEGER AS fold_of_100
FROM customers WHERE isfinite(age) WINDOW in_file AS (ORDER BY row_no)"""

TREE_CV = f"""WITH {INDEXED_CUSTOMERS},
folded AS (
    SELECT (ntile(100) OVER (ORDER BY row_no) - 1)::INTEGER AS fold, age,
        [club_member_status, fashion_news_frequency] AS cell
    FROM indexed_customers WHERE age IS NOT NULL
),
predictions AS (
    SELECT own.fold, own.cell,
        coalesce(avg(other.age) FILTER (other.cell = own.cell), avg(other.age)) AS prediction
    FROM (SELECT DISTINCT fold, cell FROM folded) own JOIN folded other ON other.fold != own.fold
    GROUP BY 1, 2
),
scores AS (
    SELECT fold, count(*) AS test_rows, avg(pow(age - prediction, 2)) AS mse,
        avg(abs(age - prediction)) AS mae,
        if(min(age) < max(age), 1 - mse / var_pop(age), NULL) AS r2
    FROM folded JOIN predictions USING (fold, cell) GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY round(mse, 9), fold) = 1 AS best_mse,
    row_number() OVER (ORDER BY round(mae, 9), fold) = 1 AS best_mae,
    row_number() OVER (ORDER BY round(r2, 9) DESC NULLS LAST, fold) = 1
        AND r2 IS NOT NULL AS best_r2
FROM scores"""

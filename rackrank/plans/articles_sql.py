"""Reference SQL for the :mod:`rackrank.plans.articles` jobs that do not need PCA."""

from rackrank.plans.common_sql import padded, is_valid_vector

MERGE_VECTOR_SHARDS = f"""
WITH vectors AS (SELECT *, count(*) AS copies FROM article_vectors GROUP BY ALL)
SELECT article_id, coalesce(vectors.copies, 0) AS copies, CASE
        WHEN vectors.copies IS NULL THEN 'missing'
        WHEN row_no IS NULL THEN 'unlisted'
        WHEN {is_valid_vector("image_vec", 512)} AND {is_valid_vector("text_vec", 512)} THEN 'ok'
        ELSE 'malformed' END AS status,
    CASE WHEN status = 'ok' THEN sqrt(list_sum([x::DOUBLE * x FOR x IN image_vec])) END
        AS image_norm,
    CASE WHEN status = 'ok' THEN sqrt(list_sum([x::DOUBLE * x FOR x IN text_vec])) END
        AS text_norm
FROM articles FULL JOIN vectors USING (article_id)"""

ONE_HOT_AUTO = """
WITH fields AS (
    SELECT article_id, column_name, category FROM articles
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (article_id, row_no))))
),
chosen AS (
    SELECT column_name FROM (SELECT DISTINCT column_name, category FROM fields)
    GROUP BY 1 HAVING count(*) <= 20
),
sold AS (SELECT article_id FROM articles SEMI JOIN purchases USING (article_id)),
hot AS (
    SELECT article_id, column_name || '_' || category AS name
    FROM fields JOIN chosen USING (column_name) JOIN sold USING (article_id)
    WHERE category IS NOT NULL
)
SELECT article_id, coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS hot_names,
    (SELECT count(DISTINCT name) FROM hot)::INTEGER AS width
FROM sold LEFT JOIN hot USING (article_id) GROUP BY 1"""

LOAD_ARTICLES_CSV = f"""
SELECT article_id, {padded("article_id")} AS article_code,
    nullif(product_code, '') AS product_code, nullif(prod_name, '') AS prod_name,
    nullif(colour_group_code, '') AS colour_group_code, nullif(index_name, '') AS index_name,
    nullif(garment_group_name, '') AS garment_group_name, nullif(detail_desc, '') AS detail_desc
FROM articles"""

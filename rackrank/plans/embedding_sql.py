"""Reference SQL for :mod:`rackrank.plans.embedding` with the default encoders."""

from rackrank.plans.common_sql import padded


def pair_counts(name: str, source: str) -> str:
    """Build CTEs that count hashed bigrams in ``source(article_id, symbols)``.

    The resulting CTE is ``name(article_id, features)``.
    """
    return f"""
{name}_buckets AS (
    SELECT article_id, (31 * a + b) % 512 AS bucket, count(*) AS n
    FROM (SELECT article_id, unnest(symbols) AS a, unnest(symbols[2:]) AS b FROM ({source}))
    WHERE b IS NOT NULL GROUP BY 1, 2
),
{name} AS (
    SELECT article_id, list(coalesce(n, 0)::FLOAT ORDER BY bucket) AS features
    FROM (SELECT article_id, unnest(range(512)) AS bucket FROM ({source}))
    LEFT JOIN {name}_buckets USING (article_id, bucket) GROUP BY 1
)"""


def _code_points(text_expr: str) -> str:
    characters = f"string_split({text_expr}, '')"
    return f"SELECT article_id, [unicode(c) FOR c IN {characters}] AS symbols FROM articles"


_PADDED_ID = padded("article_id")
_FULL_TEXT = "coalesce(detail_desc, 'nan')"
_TEXT_WINDOW = f"left({_FULL_TEXT}, 77)"
_BYTES = """
SELECT article_id, [('0x' || h)::INTEGER FOR h IN regexp_extract_all(hex(image_bytes), '..')]
    AS symbols
FROM photos WHERE image_bytes IS NOT NULL"""
_BLACK_IMAGE_VECTOR = "[if(j = 0, 1200 * 1750 * 3 - 1, 0)::FLOAT FOR j IN range(512)]"

IMAGE_VECTORS = f"""
photos AS (
    SELECT article_id, image_path, image_bytes
    FROM (
        SELECT article_id, 'images/' || left({_PADDED_ID}, 3) || '/' || {_PADDED_ID} || '.jpg' AS image_path
        FROM articles
    ) LEFT JOIN article_images USING (image_path)
), {pair_counts("photo_vectors", _BYTES)}"""

IMAGE_LOOKUP = f"""WITH {IMAGE_VECTORS}
SELECT article_id, image_path, image_bytes IS NULL AS image_missing FROM photos"""

EMBED_IMAGES = f"""WITH {IMAGE_VECTORS}
SELECT article_id, features IS NULL AS image_missing,
    coalesce(features, {_BLACK_IMAGE_VECTOR}) AS image_features
FROM articles LEFT JOIN photo_vectors USING (article_id)"""

EMBED_TEXTS = f"""WITH {pair_counts("text_vectors", _code_points(_FULL_TEXT))}
SELECT article_id, length({_FULL_TEXT})::INTEGER AS text_length, features AS text_features
FROM articles JOIN text_vectors USING (article_id)"""


def _catalog_vectors(text_expr: str) -> str:
    return f"""WITH {pair_counts("text_vectors", _code_points(text_expr))}
SELECT article_id, row_number() OVER (ORDER BY row_no) - 1 AS row_index, image_missing,
    {text_expr} AS text_used, image_features, features AS text_features
FROM articles JOIN text_vectors USING (article_id) JOIN ({EMBED_IMAGES}) USING (article_id)"""


EMBED_CATALOG = _catalog_vectors(_FULL_TEXT)
EMBED_CATALOG_WINDOWED = _catalog_vectors(_TEXT_WINDOW)

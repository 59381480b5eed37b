"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rackrank.operators.frames import literal_frame

SYLLABLES = "ba ke li mo nu ra se ti vo wu an el is or um sta pre lon dar fin".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "It's I'll we're they've 'x ''s 'rest  'd\n'll DON'T",
    "naïve café Straße İstanbul \u212a e\u0301 ٣٤ Ⅻ ½",
    "日本語のテキスト 😀😀 👩\u200d🔬\ufeff",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "trailing   \n\n",
    "a a a a a a\na a a a a a\n\n\nb",
    "x" * 5000,
]

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "_spare0 _mark _root key row place words weight votes node sample first draw a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, ``n_words`` words in total."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(n_words, rng.randint(6, 18))
        words = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    duplicate_row = (100, generate_text(1, 80))
    bad_id_rows = [
        (101, generate_text(2, 60)),
        (101, generate_text(3, 70)),
        (None, generate_text(4, 55)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(1 << 63), generate_text(0, 60_000)),
        duplicate_row,
        duplicate_row,
        *bad_id_rows,
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_frame(spark, rows, "doc_id long, text string").repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def write_data_dir(df: DataFrame, output_dir, table: str = "documents") -> str:
    df.write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def spark_xxhash64(*fields: bytes) -> int:
    """Compute Spark's ``xxhash64`` over binary-encoded values."""
    state = 42
    for field in fields:
        state = xxhash.xxh64_intdigest(field, state)
    return state - (state >> 63 << 64)

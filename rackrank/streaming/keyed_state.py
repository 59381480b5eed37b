"""Small running summaries per key in Spark's state store, hash-bucketed by key.

Rows are pre-aggregated before the shuffle, so a hot key produces one summary per Arrow batch.
A summary is any JSON value, and merging must be order-independent. Spark calls Python once for
each state row a batch updates, which costs far more than a merge. Keys therefore share state rows,
which bounds the number of calls regardless of key cardinality.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

Summary = TypeVar("Summary")


def summaries(
    df: DataFrame,
    key_col: str,
    summarise_fn: Callable[[pa.Table], Iterable[tuple[object, Summary]]],
) -> DataFrame:
    """Pre-aggregate each Arrow batch with ``summarise_fn`` into (key, JSON summary) rows."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, values = zip(*summarise_fn(pa.table(batch)))
            columns = [
                pa.array(keys, batch[key_col].type),
                pa.array(map(json.dumps, values)),
            ]
            yield pa.record_batch(columns, [key_col, "summary"])

    return df.mapInArrow(
        summarise_batches, f"{key_col} {dict(df.dtypes)[key_col]}, summary string"
    )


def merge_into_state(
    summaries_df: DataFrame,
    merge_fn: Callable[[Summary, Summary], Summary],
    output_fn: Callable[[Summary], dict],
    output_schema: str,
    num_buckets: int,
) -> DataFrame:
    """Merge a stream of :func:`summaries` into the state store, in update mode.

    Each micro-batch emits one row per updated key. ``output_fn`` converts the key's state to the
    columns of ``output_schema``.

    :param num_buckets: maximum number of state rows. Must not change across restarts.
    """
    key_col = summaries_df.columns[0]

    def update_bucket(_: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        # Store summaries as JSON strings so that only those of updated keys are deserialized.
        stored = dict(json.loads(state.get[0])) if state.exists else {}
        updated = {}
        for pdf in pdfs:
            for key, summary_json in zip(
                pdf[key_col].tolist(), pdf["summary"].tolist()
            ):
                if key not in updated and key in stored:
                    updated[key] = json.loads(stored[key])
                summary = json.loads(summary_json)
                updated[key] = (
                    merge_fn(updated[key], summary) if key in updated else summary
                )
        stored |= {key: json.dumps(summary) for key, summary in updated.items()}
        state.update((json.dumps(list(stored.items())),))
        output_rows = [json.dumps(output_fn(summary)) for summary in updated.values()]
        yield pd.DataFrame({key_col: list(updated), "summary": output_rows})

    bucketed_df = summaries_df.withColumn(
        "_bucket", pmod(xxhash64(key_col), lit(num_buckets)).cast("int")
    )
    updates_df = bucketed_df.groupBy("_bucket").applyInPandasWithState(
        update_bucket,
        summaries_df.schema,
        "summaries string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates_df.select(
        key_col, inline(array(from_json("summary", output_schema)))
    )

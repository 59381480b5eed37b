"""Format conversations with an arbitrary chat template and compute the loss mask.

A template is any function from messages to text. It is rendered on successive prefixes of the
conversation, and each turn's span is the text appended to the previous output. If an output does
not start with the previous one, the template rewrites history and these spans are unreliable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    make_valid_utf8,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackrank.llm.chat_templates import parse_marked, render_marked, unescape
from rackrank.llm.expressions import text_or_empty
from rackrank.operators.numbering import number_rows_in_large_groups
from rackrank.operators.partitioning import find_skewed_keys, repartition_by_keys

Messages = list[dict[str, str]]
Template = Callable[[Messages], str]

# Two private-use characters, substituted for a message's content to locate it in the output.
SENTINEL_CHARS = "\ue000", "\ue001"

# A user turn and its reply. Some templates require a conversation to start with a user turn.
EXCHANGE_TURNS = 2

ROWS_PER_BATCH = 256

SEGMENT_SCHEMA = (
    "conv_id long, segment long, n_segments long, formatted string, "
    "rewrites_history boolean, needs_more_context boolean, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_spans array<struct<start: int, end: int>>"
)
PART_SCHEMA = (
    "conv_id long, first int, formatted string, rewrites_history boolean, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
)
AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def format_chats(
    turns: DataFrame,
    template: Template = render_marked,
    *,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = 64,
    context_turns: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as rows of ``SEGMENT_SCHEMA``.

    By default, each conversation produces one row. Every full prefix is rendered, so the result is
    exact for any template. The cost is quadratic, so the prefixes of a long conversation are
    distributed across tasks in groups of ``segment_turns``. Spans are code point offsets into
    ``formatted``, and ``loss_spans`` cover the texts of ``loss_roles``.

    Setting ``context_turns`` assumes that the template looks back at most that many turns and never
    rewrites history. The cost is then linear, and no task needs a whole conversation: each segment
    of ``segment_turns`` turns is rendered with only its context and produces one row. Concatenating
    the rows in order gives the full output. ``needs_more_context`` flags segments that violate the
    assumption, but some violations may go undetected.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and then text. Duplicate rows become repeated turns, and null ids form one conversation.
    Texts are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    if segment_turns < 1 or not (
        context_turns is None or 0 < context_turns <= segment_turns
    ):
        raise ValueError("context_turns must lie between 1 and segment_turns")

    def add_loss_mask(result: dict) -> dict:
        loss_turns = (turn for turn in result["turns"] if turn["role"] in loss_roles)
        mask = [
            {"start": turn["text_start"], "end": turn["text_end"]}
            for turn in loss_turns
        ]
        defaults = {"segment": 0, "n_segments": 1, "needs_more_context": False}
        return defaults | result | {"loss_spans": mask}

    def format_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            messages = row.pop("messages")
            is_split = row["n_segments"] > 1
            context = context_turns if row["segment"] else 0
            result = render_incrementally(template, messages, context)
            needs_context = is_split and (
                result["rewrites_history"]
                or _needs_more_context(template, messages, context_turns)
            )
            yield add_loss_mask(row | result | {"needs_more_context": needs_context})

    if context_turns is None:
        return _format_full_conversations(
            _clean_turns(turns), template, segment_turns, add_loss_mask
        )
    segments = _split_into_segments(_clean_turns(turns), segment_turns, context_turns)
    return _map_rows(segments, format_segments, SEGMENT_SCHEMA)


def render_incrementally(
    template: Template, messages: Messages, context: int = 0
) -> dict:
    """Return ``formatted``, ``turns`` and ``rewrites_history`` for ``messages[context:]``.

    If the template rewrites history, texts are located in the final output rather than in each
    prefix, and each turn ends where its text ends. A text dropped by the template has an empty span.
    """
    result = _assemble_parts([_render_part(template, messages, range(len(messages)))])
    offset = result["turns"][context]["start"]
    fields = ("start", "end", "text_start", "text_end")
    turns = [
        turn | {name: turn[name] - offset for name in fields}
        for turn in result["turns"][context:]
    ]
    return result | {"formatted": result["formatted"][offset:], "turns": turns}


def audit_chats(segments: DataFrame) -> DataFrame:
    """Parse the default template's output into one ``AUDIT_SCHEMA`` row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text in the loss spans. Single-segment conversations are audited before the
    shuffle. Hashing is sequential, so the segments of longer conversations are sorted and streamed.
    """

    def audit_single_segments(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            is_complete = row["n_segments"] == 1
            yield (
                {"conv_id": row["conv_id"], "audit": _audit_conversation([row])}
                if is_complete
                else row
            )

    def finalize_audits(rows: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(rows, itemgetter("conv_id")):
            first = next(group)
            yield first["audit"] or _audit_conversation(chain([first], group))

    combined_schema = f"{SEGMENT_SCHEMA}, audit struct<{AUDIT_SCHEMA}>"
    partitioned = _map_rows(
        segments.drop("turns"), audit_single_segments, combined_schema
    ).repartition("conv_id")
    return _map_rows(
        partitioned.sortWithinPartitions("conv_id", "segment"),
        finalize_audits,
        AUDIT_SCHEMA,
    )


def _audit_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    audit = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for segment in segments:
        audit["conv_id"], output = segment["conv_id"], segment["formatted"]
        for role, text in parse_marked(output):
            turns_hash.update(f"{role}\n{text}\n".encode())
            audit["n_turns"] += 1
        for span in segment["loss_spans"]:
            text = unescape(output[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            audit["loss_chars"] += len(text)
        audit["formatted_chars"] += len(output)
        audit["rewrites_history"] |= segment["rewrites_history"]
    return audit | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        col("conv_id").cast("long"),
        "turn",
        make_valid_utf8(text_or_empty("role")).alias("role"),
        make_valid_utf8(text_or_empty()).alias("content"),
    )


def _format_full_conversations(
    turns: DataFrame,
    template: Template,
    part_turns: int,
    add_loss_mask: Callable[[dict], dict],
) -> DataFrame:
    def render_conversations(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield add_loss_mask(
                render_incrementally(template, row.pop("messages")) | row
            )

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            turn_range = range(len(row["messages"]))[row["first"] :][:part_turns]
            yield _render_part(template, row.pop("messages"), turn_range) | row

    def merge_parts(parts: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(parts, itemgetter("conv_id")):
            yield add_loss_mask(_assemble_parts(list(group)) | {"conv_id": conv_id})

    entry = struct(isnull("turn"), "turn", struct("role", "content").alias("message"))
    messages = sort_array(collect_list(entry))["message"].alias("messages")
    conversations = turns.groupBy("conv_id").agg(messages)
    n_turns = size("messages")
    part_starts = explode(sequence(lit(0), n_turns - 1, lit(part_turns)))
    long_chats = conversations.where(n_turns > part_turns).withColumn(
        "first", part_starts
    )
    parts = _map_rows(
        repartition_by_keys(long_chats, ["conv_id", "first"]), render_parts, PART_SCHEMA
    )
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "first")
    short_chats = _map_rows(
        conversations.where(n_turns <= part_turns), render_conversations, SEGMENT_SCHEMA
    )
    return short_chats.union(_map_rows(parts, merge_parts, SEGMENT_SCHEMA))


def _render_part(template: Template, messages: Messages, turn_range: range) -> dict:
    """Compute the spans of the turns in ``turn_range``. Only the first part includes the output."""
    final = template(messages)
    previous, spans, rewrites = (
        template(messages[: turn_range.start]) if turn_range.start else "",
        [],
        False,
    )
    for turn in turn_range:
        current = template(messages[: turn + 1]) if turn + 1 < len(messages) else final
        if rewrites := not current.startswith(previous):
            break
        text_span = _locate_text(template, messages[: turn + 1], turn, current)
        spans.append((len(previous), len(current), *(text_span or (None, None))))
        previous = current
    if rewrites := rewrites or not final.startswith(previous):
        text_spans = (
            _locate_text(template, messages, turn, final) for turn in turn_range
        )
        spans = [(None, None, *(text_span or (None, None))) for text_span in text_spans]
    fields = "role", "start", "end", "text_start", "text_end"
    turns = [
        dict(zip(fields, (messages[turn]["role"], *span)))
        for turn, span in zip(turn_range, spans)
    ]
    return {
        "formatted": "" if turn_range.start else final,
        "turns": turns,
        "rewrites_history": rewrites,
    }


def _assemble_parts(parts: list[dict]) -> dict:
    output = parts[0]["formatted"]
    rewrites = any(part["rewrites_history"] for part in parts)
    turns = [turn for part in parts for turn in part["turns"]]
    start = 0
    for turn in turns:
        if turn["text_end"] is None:
            turn["text_start"] = turn["text_end"] = start if rewrites else turn["end"]
        if rewrites:
            end = len(output) if turn is turns[-1] else max(start, turn["text_end"])
            turn["start"], turn["end"], start = start, end, end
    return {"formatted": output, "turns": turns, "rewrites_history": rewrites}


def _split_into_segments(
    turns: DataFrame, segment_turns: int, context_turns: int
) -> DataFrame:
    """Return ``conv_id, segment, n_segments, messages``. Skewed keys are numbered by range sort."""
    turns = turns.withColumn("key", coalesce(col("conv_id").cast("string"), lit("")))
    order = [asc_nulls_last("turn"), "role", "content"]

    def group_into_segments(numbered: DataFrame) -> DataFrame:
        first_segment = floor(col("place") / segment_turns)
        last_segment = floor(
            least(col("place") + context_turns, col("size") - 1) / segment_turns
        )
        entries = collect_list(
            struct("place", struct("role", "content").alias("message"))
        )
        n_segments = ceil(F.max("size") / segment_turns).alias("n_segments")
        return (
            numbered.withColumn(
                "segment", explode(sequence(first_segment, last_segment))
            )
            .groupBy("conv_id", "segment")
            .agg(n_segments, sort_array(entries)["message"].alias("messages"))
        )

    skewed_keys = find_skewed_keys(turns, "key")
    turn_window = Window.partitionBy("conv_id").orderBy(*order)
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_turns = turns.where(~col("key").isin(skewed_keys)).withColumns(
        {
            "place": row_number().over(turn_window) - 1,
            "size": count("*").over(full_window),
        }
    )
    if not skewed_keys:
        return group_into_segments(regular_turns)
    skewed_turns = number_rows_in_large_groups(
        turns.where(col("key").isin(skewed_keys)), "key", order, "place", "size"
    )
    return group_into_segments(regular_turns).unionByName(
        group_into_segments(skewed_turns)
    )


def _needs_more_context(
    template: Template, messages: Messages, context_turns: int
) -> bool:
    """Check whether limiting history to ``context_turns`` changes the rendered last exchange."""

    def render_last_exchange(turns: Messages) -> str:
        before = template(turns[:-EXCHANGE_TURNS])
        after = template(turns)
        return after[_common_prefix_length(before, after) :]

    recent = messages[-context_turns - EXCHANGE_TURNS :]
    return len(recent) < len(messages) and render_last_exchange(
        recent
    ) != render_last_exchange(messages)


def _locate_text(
    template: Template, messages: Messages, turn: int, output: str
) -> tuple[int, int] | None:
    """Find a turn's text span in ``output`` by substituting sentinels and diffing the results."""
    first, second = (
        template(
            [
                *messages[:turn],
                messages[turn] | {"content": sentinel},
                *messages[turn + 1 :],
            ]
        )
        for sentinel in SENTINEL_CHARS
    )
    if first == second:
        return None
    start = _common_prefix_length(first[: _common_prefix_length(first, second)], output)
    reversed_suffix = first[::-1][: _common_prefix_length(first[::-1], second[::-1])]
    return start, max(
        start, len(output) - _common_prefix_length(reversed_suffix, output[::-1])
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Find the length of the longest common prefix using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _map_rows(df: DataFrame, transform: Callable, schema: str) -> DataFrame:
    """Stream each partition's rows through ``transform`` as dicts, in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(offset, ROWS_PER_BATCH).to_pylist()
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)

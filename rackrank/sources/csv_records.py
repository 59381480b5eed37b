"""Read multiline CSV in a single scan while keeping large files splittable.

Spark's multiline mode reads each file in a single task. This reader instead parses every line as a
record and materializes it with flags for whether it could open or close a quoted field. Usually no
line leaves a field open, so no further work is needed. Otherwise, opening and closing lines are
paired, and only the lines in those ranges are concatenated and reparsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    from_csv,
    inline,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from rackrank.functions.lists import collect_ordered
from rackrank.functions.numbers import count_rows
from rackrank.operators.frames import literal_frame
from rackrank.sources import filesystem
from rackrank.sources.scratch import materialize

# A quote that is not closed within this many lines is treated as unmatched.
MAX_RECORD_LINES = 100_000

SPLIT_KEY = ["file", "start"]
EMBEDDED_CR_PATTERN = r"\r(?!\z)"

# Sentinel for the not yet known start line of a record that continues from a previous split.
CONTINUED_RECORD = -1


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    num_columns: int,
    options: Mapping[str, object],
    line_sep: str = "\n",
) -> DataFrame:
    """Read each non-header record as ``num_columns`` string fields followed by ``_place``.

    A stray quote (in an unquoted field, or never properly closed) affects only its own line.
    Files found to have CR-only line endings are reread with that line separator.
    """
    names = [f"field_{index}" for index in range(num_columns)]
    sep = str(options["sep"])

    def parse_record(record: Column) -> Column:
        schema = ", ".join(f"{name} string" for name in names)
        stripped = left(record, length(record) - record.endswith("\r").cast("int"))
        return inline(array(from_csv(stripped, schema, options)))

    line = col("value")
    is_complete = regexp_count(line, lit(re.escape(sep))) == num_columns - 1
    is_plain = ~line.rlike(rf'"|\A\s*\z|{EMBEDDED_CR_PATTERN}') & is_complete
    raw_df = spark.read.text(list(paths), lineSep=line_sep).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("serial"),
        "value",
        *_quote_state_flags(line, sep),
    )
    # Plain lines can be rebuilt from their parsed fields, so keep the raw text only for the rest.
    raw_columns = {"value": when(~is_plain, line), "had_return": line.endswith("\r")}
    lines_df = materialize(
        raw_df.select("*", parse_record(line)).withColumns(raw_columns)
    )
    lines_df, spans_df, cr_files = _number_lines(lines_df)
    records_df = lines_df.filter(
        ~col("is_header") & (line.isNull() | line.rlike(r"\S"))
    )
    if spans_df is not None:
        span_lines_df = spans_df.select(
            "first", explode(sequence("first", "last")).alias("number")
        )
        rebuilt_line = concat(
            array_join(array(*names), sep, ""),
            when(col("had_return"), "\r").otherwise(""),
        )
        text = array_join(
            collect_ordered(coalesce(line, rebuilt_line), "number"), line_sep
        )
        multiline_df = (
            lines_df.join(span_lines_df, "number")
            .groupBy("file", "first")
            .agg(text.alias("text"))
        )
        records_df = records_df.join(span_lines_df, "number", "left_anti").select(
            "file", "number", *names
        )
        records_df = records_df.union(
            multiline_df.select("file", "first", parse_record(col("text")))
        )
    # This filter is an optimizer barrier: it keeps casts from running on headers or partial records.
    records_df = records_df.filter(spark_partition_id() >= 0)
    result_df = records_df.select(*names, struct("file", "number").alias("_place"))
    cr_paths = [
        filesystem.escape_glob(filesystem.plain_path(file)) for file in cr_files
    ]
    return (
        result_df.union(read_records(spark, cr_paths, num_columns, options, "\r"))
        if cr_paths
        else result_df
    )


def _quote_state_flags(line: Column, sep: str) -> list[Column]:
    """Return flags describing how a line changes the quote state.

    ``opens`` means the line leaves a quoted field open. For a line that starts inside one,
    ``closes`` means it ends that field, and ``reopens`` means it then leaves another open.
    """
    sep = re.escape(sep)
    quoted_text = '[^"]*+(?:""[^"]*+)*+'
    open_pattern = rf'(?:(?:"{quoted_text}"|(?!"))[^{sep}]*+{sep})*+"{quoted_text}\z'
    patterns = {
        "opens": rf"\A{open_pattern}",
        "closes": rf'\A{quoted_text}"(?:{sep}|\r?\z)',
        "reopens": rf'\A{quoted_text}"{sep}{open_pattern}',
    }
    return [
        (line.contains('"') & line.rlike(pattern)).alias(name)
        for name, pattern in patterns.items()
    ]


def _number_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame | None, set[str]]:
    """Return the lines with ``number`` and ``is_header``, the ``first`` and ``last`` line of each
    multiline record, and the files excluded for having CR-only line endings.

    Collects one row per split to the driver to determine its line offset and initial quote state.
    """

    @arrow_udf("array<bigint>")
    def find_end_states(markers: pa.Array) -> pa.Array:
        end_states = [
            [
                _find_record_boundaries(split_markers, state)[1]
                for state in (None, CONTINUED_RECORD)
            ]
            for split_markers in markers.to_pylist()
        ]
        return pa.array(end_states, pa.list_(pa.int64()))

    @arrow_udf("array<array<bigint>>")
    def find_spans(markers: pa.Array, initial_states: pa.Array) -> pa.Array:
        spans = [
            _find_record_boundaries(*args)[0]
            for args in zip(markers.to_pylist(), initial_states.to_pylist())
        ]
        return pa.array(spans, pa.list_(pa.list_(pa.int64())))

    marker = struct("serial", "opens", "closes", "reopens")
    markers_df = lines_df.filter("opens OR closes").groupBy(*SPLIT_KEY)
    markers_df = markers_df.agg(sort_array(collect_list(marker)).alias("marks"))
    first_line_has_cr = min_by(col("value").rlike(EMBEDDED_CR_PATTERN), "serial").alias(
        "has_return"
    )
    splits = lines_df.groupBy(*SPLIT_KEY).agg(
        F.min("serial"), count_rows(), first_line_has_cr
    )
    if has_open_quotes := not lines_df.filter("opens").isEmpty():
        splits = splits.join(
            markers_df.select(*SPLIT_KEY, find_end_states("marks")), SPLIT_KEY, "left"
        )
    splits = sorted(splits.collect())
    cr_files = {split.file for split in splits if split.has_return and not split.start}

    split_offsets = []
    line_number = 0
    record_start = None
    for file, start, first_line_id, line_count, _, *end_states in splits:
        if file in cr_files:
            continue
        record_start = record_start if start else None
        offset = line_number - first_line_id
        initial_state = None if record_start is None else record_start - offset
        split_offsets.append(
            (file, start, offset, initial_state, None if start else first_line_id)
        )
        if (
            any(end_states)
            and (end_state := end_states[0][record_start is not None])
            != CONTINUED_RECORD
        ):
            record_start = None if end_state is None else end_state + offset
        line_number += line_count
    schema = "file string, start bigint, shift bigint, entry bigint, header bigint"
    split_offsets = literal_frame(lines_df.sparkSession, split_offsets, schema)

    numbered_df = lines_df.join(split_offsets, SPLIT_KEY).withColumns(
        {"number": expr("serial + shift"), "is_header": expr("serial <=> header")}
    )
    if not has_open_quotes:
        return numbered_df, None, cr_files
    spans_df = markers_df.join(split_offsets, SPLIT_KEY).select(
        "shift", explode(find_spans("marks", "entry"))
    )
    spans_df = spans_df.selectExpr("col[0] + shift AS first", "col[1] + shift AS last")
    return (
        numbered_df,
        materialize(spans_df.filter(f"last - first < {MAX_RECORD_LINES}")),
        cr_files,
    )


def _find_record_boundaries(
    markers: Iterable[dict], record_start: int | None
) -> tuple[list[list[int]], int | None]:
    """Return the spans of multiline records ending in a split, and the start of any left open."""
    spans = []
    for marker in markers:
        if record_start is None or not marker["closes"]:
            record_start = marker["serial"] if marker["opens"] else None
        elif not marker["reopens"]:
            spans.append([record_start, marker["serial"]])
            record_start = None
    return spans, record_start

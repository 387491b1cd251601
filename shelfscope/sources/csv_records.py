"""Read CSV files as a table of complete records, splitting large files across tasks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside quotes. This module evaluates each block for both initial states, then resolves
the actual state from the last line of each block. Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfscope.functions import csv_text
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.operators.reshape import with_pushdown_barrier
from shelfscope.sources.csv_blocks import BLOCK_KEYS, TRACE_SCHEMA, trace_blocks
from shelfscope.workspace import materialize

_RECORD_KEYS = ["file_name", "record_no"]


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return each record's ``file_name``, ``record_no`` (0-based first line) and ``record_text``.

    Lines are concatenated only if a later line properly closes the quoted field, so a truncated
    record does not consume the records after it.
    """
    classified = _classify_lines(spark.read.text(paths, lineSep="\n"))
    lines = materialize(classified.mapInArrow(trace_blocks, TRACE_SCHEMA))
    numbered = lines.join(
        materialize_for_join(_compute_block_start_states(lines)), BLOCK_KEYS
    ).select(
        "file_name",
        coalesce(_record_start(), "open_record").alias("record_no"),
        (col("first_line") + col("index")).alias("line_no"),
        _select_quote_state()["open"].alias("open"),
        "line",
    )
    is_single_line = (col("record_no") == col("line_no")) & ~col("open")
    single_line_records = numbered.filter(is_single_line).select(*_RECORD_KEYS, "line")
    records = single_line_records.union(_join_lines(numbered.filter(~is_single_line)))
    return records.select(
        *_RECORD_KEYS, _strip_carriage_return(col("line")).alias("record_text")
    )


def _classify_lines(text_df: DataFrame) -> DataFrame:
    """Tag each line with its block and quote state transition flags; see ``trace_blocks``."""
    line = col("line")
    lines = text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    quote_prefixed_line = concat(lit('"'), _strip_carriage_return(line))
    quote_flags = {
        "opens": csv_text.has_unclosed_quote(line),
        "stays_open": csv_text.has_unclosed_quote(quote_prefixed_line),
        "closes": csv_text.has_valid_quoting(quote_prefixed_line),
    }
    opens, stays_open, closes = map(col, quote_flags)
    return with_pushdown_barrier(lines, quote_flags).select(
        *lines.columns,
        opens,
        (stays_open | (opens & ~closes)).alias("keeps_open"),
        (stays_open | closes).alias("continues"),
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (``inside``), ``first_line`` and ``open_record``."""
    last_line = F.max(struct("index", "if_outside", "if_inside")).alias("last")
    block_ends = lines.groupBy(*BLOCK_KEYS).agg(last_line)
    blocks = block_ends.select(
        *BLOCK_KEYS,
        "last.*",
        col("last.if_outside.open").alias("opens"),
        col("last.if_inside.open").alias("keeps_open"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    start_states = _with_quote_state(blocks, file_window).withColumns(
        {
            "inside": lag(_is_quote_open(starts_inside=False), 1, False).over(
                file_window
            ),
            "first_line": zeroifnull(F.sum(col("index") + 1).over(preceding_window)),
        }
    )
    open_record = F.max(_record_start()).over(preceding_window).alias("open_record")
    return start_states.select(*BLOCK_KEYS, "inside", "first_line", open_record)


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the columns that ``_is_quote_open`` needs, given one quote state transition per row.

    ``opens`` and ``keeps_open`` are a row's end states when starting outside and inside quotes. If
    they are equal, the row resets the state; otherwise it toggles or preserves it. The last reset
    and the toggle count therefore determine the state at every row.
    """
    opens = col("opens")
    keeps_open = col("keeps_open")
    with_parity = df.withColumn(
        "swapped", count_if(opens & ~keeps_open).over(window) % 2 == 1
    )
    base_state = when(opens == keeps_open, opens != col("swapped"))
    return with_parity.withColumn(
        "settled", last(base_state, ignorenulls=True).over(window)
    )


def _is_quote_open(starts_inside: bool) -> Column:
    return coalesce("settled", lit(starts_inside)) != col("swapped")


def _select_quote_state() -> Column:
    return when(col("inside"), col("if_inside")).otherwise(col("if_outside"))


def _record_start() -> Column:
    return col("first_line") + _select_quote_state()["start"]


def _join_lines(lines: DataFrame) -> DataFrame:
    closed = lines.filter(~col("open")).select(
        *_RECORD_KEYS, col("record_no").alias("closed")
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    return (
        skew_join(lines, closed, _RECORD_KEYS, "left")
        .groupBy("file_name", coalesce("closed", "line_no"))
        .agg(array_join(sorted_lines["line"], "\n"))
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)

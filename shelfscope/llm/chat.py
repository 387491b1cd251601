"""Split conversations into token-limited training windows using built-in DataFrame functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfscope.llm.chat_template import ChatTemplate
from shelfscope.llm.frames import text_or_empty
from shelfscope.operators.joins import skew_join
from shelfscope.operators.ranking import with_row_index
from shelfscope.operators.reshape import with_pushdown_barrier
from shelfscope.workspace import materialize

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits. ``tokens`` includes the history repeated from preceding turns.

    A new window starts every ``segment_turns`` turns, regardless of turn numbering, so the
    segments of a very long conversation can be processed by different tasks.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 128

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError(
                "history_turns must be at least 0 and below segment_turns."
            )


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count using the common heuristic of four bytes per token."""
    return ceil(octet_length(text) / 4)


def build_chat_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    A window's first ``repeated_turns`` are context: the conversation's first system turn, then
    limited history. Every turn is new in exactly one window, and ``loss_spans`` (zero-based
    ``start`` and ``length``, in code points of ``text``) cover only new assistant text. Windows are
    ordered by ``segment`` and ``window``. Turns are never truncated, so ``n_tokens`` can exceed the
    budget, but only when a single turn plus the system turn does. ``tokens`` overrides the
    estimated token count of a formatted turn.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Rows with the same turn number, including duplicates, are all
    kept and ordered by role and text.
    """
    segmented_turns = _assign_segments(_format_turns(turns, template, tokens), budget)
    segments = _build_segments(segmented_turns).join(
        _replicate_system_turns(segmented_turns), "part", "left"
    )
    with_spans = with_pushdown_barrier(
        segments, {"spans": _compute_window_spans(budget)}
    )
    spans = with_spans.select("*", posexplode("spans").alias("index", "span"))

    span = col("span")
    end = coalesce(get("spans", col("index") + 1)["start"], lit(_MAX_LONG))
    system_turn = F.filter(array("system"), lambda _: span["pinned"])
    context = concat(system_turn, _turns_between(span["context_start"], span["start"]))
    windows = spans.select(
        "part.conv_id",
        "part.segment",
        col("index").alias("window"),
        context.alias("context"),
        _turns_between(span["start"], end).alias("new"),
    )
    all_turns = concat("context", "new")
    return windows.select(
        "conv_id",
        "segment",
        "window",
        array_join(all_turns["text"], "").alias("text"),
        _array_sum(all_turns["tokens"]).alias("n_tokens"),
        size("context").alias("repeated_turns"),
        _compute_loss_spans(template).alias("loss_spans"),
    )


def _format_turns(
    turns: DataFrame, template: ChatTemplate, tokens: Column | None
) -> DataFrame:
    """Return ``conv_id`` and a rendered ``turn`` struct that sorts in conversation order."""
    role = coalesce("role", lit(""))
    text = template.render(role, text_or_empty())
    token_count = (
        estimate_tokens(text)
        if tokens is None
        else coalesce(tokens, estimate_tokens(text))
    )
    turn = struct(
        coalesce(col("turn").cast("long"), lit(_MAX_LONG)).alias("number"),
        role.alias("role"),
        text.alias("text"),
        greatest(token_count.cast("long"), lit(1)).alias("tokens"),
    )
    return turns.select("conv_id", turn.alias("turn"))


def _assign_segments(formatted: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``segment`` by position; ``is_lent`` flags overlap with the next segment.

    Only conversations that span multiple segments need row numbering.
    """
    segment_size = budget.segment_turns
    # Wrap the ID in a struct to make the join key null-safe.
    keyed = formatted.withColumn("key", struct("conv_id"))
    long_conv_keys = materialize(
        keyed.groupBy("key").count().filter(col("count") > segment_size).select("key")
    )
    segment_defaults = {"segment": lit(0).cast("long"), "is_lent": lit(False)}
    if long_conv_keys.isEmpty():
        return formatted.withColumns(segment_defaults)

    turns = materialize(skew_join(keyed, long_conv_keys, "key"))
    numbered = with_row_index(turns, turns.count(), ["conv_id", "turn"], "place")
    conv_offsets = materialize(
        numbered.groupBy("key").agg(F.min("place").alias("first"))
    )
    position = col("place") - col("first")
    long_conv_turns = skew_join(numbered, conv_offsets, "key").select(
        *formatted.columns,
        call_function("div", position, lit(segment_size)).alias("segment"),
        (position % segment_size >= segment_size - budget.history_turns).alias(
            "is_lent"
        ),
    )
    short_conv_turns = skew_join(keyed, long_conv_keys, "key", "left_anti").drop("key")
    return short_conv_turns.withColumns(segment_defaults).unionByName(
        materialize(long_conv_turns)
    )


def _segment_key(ahead: int = 0) -> Column:
    return struct("conv_id", (col("segment") + ahead).alias("segment"))


def _build_segments(segmented_turns: DataFrame) -> DataFrame:
    """Collect each segment's turns into a sorted ``entries`` array with token prefix sums.

    Each segment also includes the last turns of the previous segment as history.
    """
    overlap_flags = when(col("is_lent"), lit([False, True])).otherwise(lit([False]))
    exploded = segmented_turns.withColumn(
        "borrowed", explode(overlap_flags)
    ).withColumn(
        "part", when(col("borrowed"), _segment_key(ahead=1)).otherwise(_segment_key())
    )
    window_spec = Window.partitionBy("part").orderBy(desc("borrowed"), "turn")
    end = F.sum("turn.tokens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    entry = struct((end - col("turn.tokens")).alias("start"), "borrowed", "turn")
    entries = sort_array(collect_list("entry")).alias("entries")
    return exploded.select("part", entry.alias("entry")).groupBy("part").agg(entries)


def _replicate_system_turns(segmented_turns: DataFrame) -> DataFrame:
    """Replicate each conversation's first ``system`` turn to all of its segments."""
    system_turns = segmented_turns.filter(col("turn.role") == "system")
    first_system_turns = system_turns.groupBy("conv_id").agg(
        F.min("turn").alias("system")
    )
    segment_keys = segmented_turns.select(_segment_key().alias("part")).distinct()
    return segment_keys.join(
        first_system_turns, col("part.conv_id").eqNullSafe(col("conv_id"))
    ).drop("conv_id")


def _compute_window_spans(budget: WindowBudget) -> Column:
    """Scan the token prefix sums, starting a new window when a turn overflows the current one."""
    system_turn = col("system")

    def build_span(entry: Column, index: Column) -> Column:
        is_pinned = coalesce(system_turn < entry["turn"], lit(False))
        available_tokens = budget.tokens - when(
            is_pinned, system_turn["tokens"]
        ).otherwise(0)
        history_budget = least(
            lit(budget.history_tokens), available_tokens - entry["turn"]["tokens"]
        )
        lookback = least(index, lit(budget.history_turns))
        history = F.filter(
            F.slice("entries", index - lookback + 1, lookback),
            lambda e: (entry["start"] - e["start"] <= history_budget)
            & (~is_pinned | (e["turn"] > system_turn)),
        )
        context_start = coalesce(get(history, 0)["start"], entry["start"])
        return struct(
            context_start.alias("context_start"),
            entry["start"].alias("start"),
            (context_start + available_tokens).alias("limit"),
            is_pinned.alias("pinned"),
        )

    def accumulate_spans(spans: Column, index: Column) -> Column:
        entry = get("entries", index)
        limit = try_element_at(spans, lit(-1))["limit"]
        fits = entry["start"] + entry["turn"]["tokens"] <= limit
        extended_spans = concat(spans, array(build_span(entry, index)))
        return when(entry["borrowed"] | fits, spans).otherwise(extended_spans)

    empty_spans = array().cast(
        "array<struct<context_start:long,start:long,limit:long,pinned:boolean>>"
    )
    return aggregate(
        sequence(lit(0), size("entries") - 1), empty_spans, accumulate_spans
    )


def _turns_between(start: Column, end: Column) -> Column:
    return F.filter("entries", lambda e: (e["start"] >= start) & (e["start"] < end))[
        "turn"
    ]


def _compute_loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header_length = length(template.heading(lit("assistant")))
        turn_length = length(turn["text"])
        span = struct(
            (acc["at"] + header_length).alias("start"),
            (turn_length - header_length - len(template.turn_end)).alias("length"),
        )
        new_spans = F.filter(array(span), lambda _: turn["role"] == "assistant")
        spans = concat(acc["spans"], new_spans)
        return struct((acc["at"] + turn_length).alias("at"), spans.alias("spans"))

    context_length = length(array_join("context.text", "")).alias("at")
    empty_spans = array().cast("array<struct<start:int,length:int>>").alias("spans")
    return aggregate("new", struct(context_length, empty_spans), accumulate_spans)[
        "spans"
    ]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

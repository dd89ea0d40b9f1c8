"""Chat template formatting using only built-in Spark expressions.

A conversation's turns are collected and sorted, adjacent turns with the same role are merged into a message, and the
messages are concatenated::

    <s>user<msg>Hello<sep>Anyone there?</s><s>assistant<msg>Yes.</s>

Control strings inside a role or text are escaped by inserting a backslash after their first character, even if they
already have backslashes there. All other text is unchanged, so the original turns can always be parsed back.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    concat,
    expr,
    flatten,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from staymix.functions import PRECEDING_ROWS_FRAME, exprs
from staymix.sources.scratch import materialize

OPEN = "<s>"
BODY = "<msg>"
SEPARATOR = "<sep>"
CLOSE = "</s>"
# This template's markers, plus those of other common templates that a tokenizer might also treat as special tokens.
CONTROL_STRINGS = (
    OPEN,
    BODY,
    SEPARATOR,
    CLOSE,
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)
SEGMENT_TURNS = 1024


def escape(text: Column) -> Column:
    """Escape every control string by inserting a backslash after its first character."""
    return regexp_replace(text, _control_start_pattern(r"\\*"), r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return regexp_replace(text, _control_start_pattern(r"\\+") + r"\\", "$1")


def format_chats(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as training examples.

    The output columns are ``conv_id, segment, formatted, loss_spans, carried_role``. Each conversation yields one
    example per ``segment`` of up to ``segment_turns`` turns, which spreads very long conversations across tasks.
    Concatenating the segments reproduces the full conversation exactly. ``carried_role`` is the role of the continued
    message if a segment starts mid-message, and null otherwise. ``loss_spans`` holds the zero-based ``start`` and the
    ``length``, in code points, of each text from ``trained_role``.

    Null roles and texts are treated as empty, null turn numbers sort first, and null ids form one conversation. Rows
    with duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored, and empty input
    produces empty output.
    """
    cleaned_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    agg_exprs = [
        "array_sort(collect_list(turn)) AS turns",
        "max(role_before) AS before",
        "max(role_after) AS after",
    ]
    segments_df = (
        _assign_segments(cleaned_df, segment_turns)
        .groupBy("conv_id", "segment")
        .agg(*exprs(*agg_exprs))
    )
    messages_df = segments_df.filter("size(turns) > 0").withColumn(
        "messages", _merge_adjacent_turns(col("turns"))
    )

    def render_message(message: Column, index: Column) -> Column:
        is_continuation = (index == 0) & (message["role"] == col("before"))
        is_unfinished = (index == size("messages") - 1) & (
            message["role"] == col("after")
        )
        return _pieces(message, trained_role, is_continuation, is_unfinished)

    return messages_df.withColumn(
        "pieces", flatten(transform("messages", render_message))
    ).select(
        "conv_id",
        "segment",
        array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
        expr("if(turns[0].role = before, before, NULL) AS carried_role"),
    )


def parse_turns(formatted: Column, carried_role: Column | None = None) -> Column:
    """Parse a formatted conversation, or a segment with its ``carried_role``, into an array of ``role, text``."""
    if carried_role is not None:
        remainder = substr(formatted, lit(len(SEPARATOR) + 1))
        formatted = when(carried_role.isNull(), formatted).otherwise(
            concat(_format_header(carried_role), remainder)
        )

    def parse_message(message: Column) -> Column:
        role = unescape(substring_index(substring_index(message, BODY, 1), OPEN, -1))
        texts = split(substring_index(message, BODY, -1), re.escape(SEPARATOR))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    return flatten(
        transform(array_remove(split(formatted, re.escape(CLOSE)), ""), parse_message)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss spans."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def _control_start_pattern(backslash_pattern: str) -> str:
    """Build a regex capturing the first character of a control string that has ``backslash_pattern`` right after it."""
    alternatives = (
        f"{re.escape(control[0])}(?={backslash_pattern}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    first_characters = re.escape(
        "".join(sorted({control[0] for control in CONTROL_STRINGS}))
    )
    return f"(?=[{first_characters}])({'|'.join(alternatives)})"


def _assign_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each ``turn`` a ``segment``, and add boundary rows with a segment's ``role_before`` or ``role_after``."""
    turn_expr = "struct(turn, role, text) AS turn"
    null_role_exprs = ["string(NULL) AS role_before", "string(NULL) AS role_after"]
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.withColumn("chat", struct("conv_id"))
    long_chats_df = materialize(
        keyed_df.groupBy("chat").count().filter(f"count > {segment_turns}"),
        "long-chats",
    )
    if long_chats_df.isEmpty():
        return turns_df.selectExpr(
            "conv_id", "0L AS segment", turn_expr, *null_role_exprs
        )
    single_segment_df = keyed_df.join(long_chats_df, "chat", "left_anti").selectExpr(
        "conv_id", "0L AS segment", turn_expr, *null_role_exprs
    )
    ranked_df = _with_turn_rank(keyed_df.join(long_chats_df, "chat", "left_semi"))
    segmented_df = ranked_df.selectExpr(
        "*", f"rank DIV {segment_turns} AS segment", f"rank % {segment_turns} AS place"
    )
    last_turns_df = segmented_df.filter(f"place = {segment_turns - 1}")
    first_turns_df = segmented_df.filter("place = 0 AND segment > 0")
    multi_segment_dfs = [
        segmented_df.selectExpr("conv_id", "segment", turn_expr),
        last_turns_df.selectExpr(
            "conv_id", "segment + 1 AS segment", "role AS role_before"
        ),
        first_turns_df.selectExpr(
            "conv_id", "segment - 1 AS segment", "role AS role_after"
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        multi_segment_dfs,
        single_segment_df,
    )


def _with_turn_rank(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``rank`` within its chat. Range partitioning means no task needs a whole chat."""
    sorted_df = turns_df.orderBy("conv_id", "turn", "role", "text")
    numbered_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS serial"
    )
    materialized_df = materialize(numbered_df, "sorted-turns")
    partition_stats_df = materialized_df.groupBy("chat", "part").agg(
        *exprs("count(*) AS turns", "min(serial) AS start")
    )
    offset_expr = f"coalesce(sum(turns) OVER (PARTITION BY chat ORDER BY part {PRECEDING_ROWS_FRAME}), 0) - start AS shift"
    offsets_df = materialize(
        partition_stats_df.selectExpr("chat", "part", offset_expr), "turn-shifts"
    )
    return materialized_df.join(offsets_df, ["chat", "part"]).selectExpr(
        "*", "serial + shift AS rank"
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent turns of the same role into messages of ``role`` and ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        extended_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        new_message = struct(
            turn["role"].alias("role"), array(turn["text"]).alias("texts")
        )
        merged = array_append(
            F.slice(messages, 1, size(messages) - 1), extended_message
        )
        return when(last_message["role"] == turn["role"], merged).otherwise(
            array_append(messages, new_message)
        )

    return aggregate(
        turns, array().cast("ARRAY<STRUCT<role STRING, texts ARRAY<STRING>>>"), add_turn
    )


def _format_header(role: Column) -> Column:
    return concat(lit(OPEN), escape(role), lit(BODY))


def _pieces(
    message: Column, trained_role: str, is_continuation: Column, is_unfinished: Column
) -> Column:
    """Render a message as consecutive ``text`` pieces, with a ``trained`` flag marking those included in the loss.

    Omit the header if the message began in an earlier segment, and the closing marker if it continues in the next.
    """

    def make_piece(text: Column, is_trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(is_trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        marker = when((index > 0) | is_continuation, SEPARATOR).otherwise(
            _format_header(message["role"])
        )
        return array(
            make_piece(marker),
            make_piece(escape(text), message["role"] == trained_role),
        )

    closing_piece = make_piece(when(is_unfinished, "").otherwise(CLOSE))
    return concat(
        flatten(transform(message["texts"], render_turn)), array(closing_piece)
    )


def _compute_loss_spans(pieces: Column) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = struct(acc["position"].alias("start"), length.alias("length"))
        spans = when(piece["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (acc["position"] + length).alias("position"), spans.alias("spans")
        )

    empty_spans = array().cast("ARRAY<STRUCT<start INT, length INT>>")
    return aggregate(
        pieces, struct(lit(0).alias("position"), empty_spans.alias("spans")), add_piece
    )["spans"]

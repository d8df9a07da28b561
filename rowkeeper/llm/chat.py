"""Format conversations as training text with a loss mask, using only Spark expressions.

Consecutive turns with the same role are merged into one block, with a separate tag for each text:

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Tags inside a role or text are escaped with a backslash after the "<", as are sequences that already
look like escaped tags. All other text is unchanged, and `parse_conversations` reverses the
formatting losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from rowkeeper.llm.batches import text_or_empty
from rowkeeper.llm.joins import skew_safe_left_join, materialize
from rowkeeper.operators.ordering import KeyOrder

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
TURNS_PER_SEGMENT = 1024
TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
SEGMENT_COLUMN_TYPES = {
    "segment": "long",
    "place": "long",
    "role_before": "string",
    "role_after": "string",
}
BLOCKS_DDL = "array<struct<role:string,texts:array<string>>>"
SPANS_DDL = "array<struct<start:int,end:int>>"


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{TAG_LOOKAHEAD}", "<")


def format_conversations(
    turns_df: DataFrame,
    loss_role: str = "assistant",
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format turns into rows of `conv_id`, `segment`, `open_role`, `formatted` and `loss_spans`.

    `turns_df` must have `conv_id`, `turn`, `role` and `text` columns. Loss spans are end-exclusive
    code point offsets into `formatted` that cover the texts of `loss_role`, excluding tags.

    Each conversation normally produces one row with a null `segment`. Conversations longer than
    `segment_turns` turns are never collected into one row. They are split into segments of that
    size, numbered from 0, which concatenate to the same text. `open_role` is the role of the block
    continued from the previous segment, if any.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. Null roles and texts are treated as empty strings, and rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    normalized_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().cast("int").alias("is_unnumbered"),
        coalesce(col("turn").cast("long"), lit(0)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    segments_df = (
        _assign_segments(normalized_df, segment_turns)
        .groupBy("conversation.conv_id", "segment")
        .agg(
            sort_array(collect_list(struct(*TURN_ORDER))).alias("turns"),
            expr("min_by(if(role = role_before, role, NULL), place) AS open_role"),
            expr("max_by(role = role_after, place) AS stays_open"),
        )
        .withColumn(
            "blocks", aggregate("turns", array().cast(BLOCKS_DDL), _append_turn)
        )
        .withColumn("rendered", array_join(transform("blocks", _render_block), ""))
    )
    # A block that spans several segments is opened only in the first and closed only in the last.
    prefix_len = length(_block_prefix(col("open_role")))
    suffix_len = when(col("stays_open"), len(CLOSE)).otherwise(0)
    return segments_df.select(
        "conv_id",
        "segment",
        "open_role",
        col("rendered")
        .substr(prefix_len + 1, length("rendered") - prefix_len - suffix_len)
        .alias("formatted"),
        _compute_loss_spans(col("blocks"), escape(lit(loss_role)), -prefix_len).alias(
            "loss_spans"
        ),
    )


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse `formatted` into `turns` and add `loss_text`, the concatenated loss span texts."""

    def parse_block(block: Column) -> Column:
        role = unescape(
            substring_index(block, TEXT, 1).substr(len(OPEN) + 1, 2**31 - 1)
        )
        texts = F.filter(split(block, TEXT), lambda _, index: index > 0)
        return transform(
            texts, lambda t: struct(role.alias("role"), unescape(t).alias("text"))
        )

    def extract_span_text(span: Column) -> Column:
        return unescape(
            col("formatted").substr(span["start"] + 1, span["end"] - span["start"])
        )

    prefixed_text = concat(_block_prefix(col("open_role")), col("formatted"))
    blocks = array_remove(split(prefixed_text, CLOSE), "")
    return formatted_df.withColumns(
        {
            "turns": flatten(transform(blocks, parse_block)),
            "loss_text": array_join(transform("loss_spans", extract_span_text), ""),
        }
    )


def _assign_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Add `segment`, `place`, `role_before` and `role_after`, all null for short conversations."""
    long_counts_df = (
        df.groupBy("conversation").count().filter(col("count") > segment_turns)
    )
    long_conversations = long_counts_df.select(
        "conversation", monotonically_increasing_id().alias("long_id")
    )
    long_conversations = materialize(long_conversations, "long-conversations")
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in SEGMENT_COLUMN_TYPES.items()
    }
    if not long_conversations.metrics["rows"]:
        return df.withColumns(null_columns)
    joined_df = skew_safe_left_join(
        df, long_conversations, "conversation", spread_by=struct(*TURN_ORDER)
    )
    # The id breaks ties between duplicate rows. Materialize it so it is stable across task retries.
    long_turns_df = joined_df.filter("long_id IS NOT NULL").withColumn(
        "id", monotonically_increasing_id()
    )
    long_turns_df = materialize(long_turns_df, "long-turns").rows
    numbered_df = KeyOrder.of(long_turns_df, ["long_id"], [*TURN_ORDER, "id"]).scan(
        long_turns_df,
        number="place",
        previous={"role_before": "role"},
        following={"role_after": "role"},
    )
    numbered_df = numbered_df.withColumn(
        "segment", expr(f"(place - 1) DIV {segment_turns}")
    )
    return (
        joined_df.filter("long_id IS NULL")
        .withColumns(null_columns)
        .unionByName(numbered_df.drop("id"))
    )


def _block_prefix(role: Column) -> Column:
    """Return the opening tag and escaped role, or an empty string if `role` is null."""
    return coalesce(concat(lit(OPEN), escape(role)), lit(""))


def _append_turn(blocks: Column, turn: Column) -> Column:
    """Escape a turn and append it to the last block if the roles match, or start a new block."""
    role = escape(turn["role"])
    texts = array(escape(turn["text"]))
    last_block = try_element_at(blocks, lit(-1))
    merged = struct(
        role.alias("role"), concat(last_block["texts"], texts).alias("texts")
    )
    return when(
        last_block["role"] == role,
        concat(F.slice(blocks, 1, size(blocks) - 1), array(merged)),
    ).otherwise(concat(blocks, array(struct(role.alias("role"), texts.alias("texts")))))


def _render_block(block: Column) -> Column:
    return concat(lit(OPEN), concat_ws(TEXT, block["role"], block["texts"]), lit(CLOSE))


def _compute_loss_spans(
    blocks: Column, loss_role: Column, start_offset: Column
) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def accumulate_block(block_acc: Column, block: Column) -> Column:
        def accumulate_text(acc: Column, text: Column) -> Column:
            start = acc["position"] + len(TEXT)
            span = struct(start.alias("start"), (start + length(text)).alias("end"))
            spans = when(block["role"] == loss_role, concat(acc["spans"], array(span)))
            return make_state(span["end"], spans.otherwise(acc["spans"]))

        def close_block(acc: Column) -> Column:
            return make_state(acc["position"] + len(CLOSE), acc["spans"])

        initial_state = make_state(
            block_acc["position"] + len(OPEN) + length(block["role"]),
            block_acc["spans"],
        )
        return aggregate(block["texts"], initial_state, accumulate_text, close_block)

    return aggregate(
        blocks, make_state(start_offset, array().cast(SPANS_DDL)), accumulate_block
    )["spans"]

"""Format chat turns into training text and a loss mask using only native Spark expressions.

Consecutive turns with the same role are merged into one message::

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

To prevent marker injection, a backslash is inserted after each ``<`` that is followed by ``|`` or a backslash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from flatmarket.llm import groups
from flatmarket.llm.text import null_to_empty
from flatmarket.operators.joins import Lookup
from flatmarket.operators.ranking import with_row_number
from flatmarket.scratch import frees_scratch, materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LINE_BREAK_IN_ROLE = "<|im_nl|>"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_chats(
    turns: DataFrame, target_role: str = "assistant", part_turns: int = 512
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``divided``, ``formatted`` and ``loss_spans`` (the zero-based start and length of
    each ``target_role`` text, in code points of ``formatted``). Each conversation produces one row (part 0) unless it
    exceeds ``part_turns`` turns. Longer conversations are split so that no task has to hold one in full; concatenating
    the parts reproduces the unsplit text exactly.

    Null roles and texts are treated as empty. Turns are ordered by ``turn`` with nulls last, then by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    entries_df = _assign_parts(
        turns.select(struct("conv_id").alias("chat"), entry.alias("entry")), part_turns
    )
    # Grouping by ``divided`` lets Spark push filters on it below the shuffle.
    parts_df = entries_df.groupBy("chat", "part", "divided").agg(
        _merge_same_role(sort_array(collect_list("entry"))).alias("messages"),
        F.max("role_before").alias("role_before"),
        F.max("role_after").alias("role_after"),
    )
    return parts_df.withColumn("pieces", _format_turns(target_role)).select(
        "chat.conv_id",
        "part",
        "divided",
        array_join(
            transform("pieces", lambda x: concat(x.opening, x.body, x.closing)), ""
        ).alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_chats(parts_df: DataFrame) -> DataFrame:
    """Parse ``format_chats`` output for auditing. Each conversation must fit in one row; only split ones are shuffled.

    Returns ``conv_id``, ``turns`` (role and text), ``loss_text`` (the concatenated loss spans) and ``formatted_chars``.
    """
    span_texts = transform(
        "loss_spans",
        lambda span: unescape(substring("formatted", span.start + 1, span.length)),
    )
    part = struct("part", "formatted", array_join(span_texts, "").alias("loss_text"))
    unsplit_df = parts_df.filter("NOT divided").select(
        "conv_id", array(part).alias("parts")
    )
    merged_df = (
        parts_df.filter("divided")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(part)).alias("parts"))
    )
    chats_df = unsplit_df.union(merged_df).withColumn(
        "formatted", array_join("parts.formatted", "")
    )

    def parse_turns(role_and_body: Column) -> Column:
        role = unescape(replace(role_and_body[0], lit(LINE_BREAK_IN_ROLE), lit("\n")))
        texts = _split_at(role_and_body[1], SEPARATOR)
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = array_remove(_split_at(col("formatted"), END), "")
    role_body_pairs = transform(
        messages, lambda message: split(substr(message, lit(len(START) + 1)), "\n", 2)
    )
    return chats_df.select(
        "conv_id",
        flatten(transform(role_body_pairs, parse_turns)).alias("turns"),
        array_join("parts.loss_text", "").alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _split_at(text: Column, delimiter: str) -> Column:
    return split(text, rf"\Q{delimiter}\E")


@frees_scratch
def _assign_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn to a ``part``. Extra rows with a null ``entry`` carry the roles before and after each part."""
    turn_counts_df = groups.summarize(rows, ["chat"])
    long_chats = Lookup.of(
        turn_counts_df.filter(col("group_rows") > part_turns).select("chat"), ["chat"]
    )
    null_role = lit(None).cast("string")
    defaults = {
        "part": lit(0).cast("long"),
        "divided": lit(False),
        "role_before": null_role,
        "role_after": null_role,
    }
    if not long_chats.size:
        return rows.withColumns(defaults)

    # ``serial`` spreads duplicate rows across range partitions. They are interchangeable, so its order does not matter.
    long_df = materialize(
        long_chats.join(rows, "left_semi").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    ranked_df = materialize(
        with_row_number(long_df, ["chat", "entry", "serial"], "rank")
    )
    offsets_df = materialize(
        groups.summarize(ranked_df, ["chat"], F.min("rank").alias("first_rank"))
    )
    indexed_df = groups.attach(ranked_df, offsets_df, ["chat"]).withColumn(
        "place", col("rank") - col("first_rank")
    )

    turn_index = col("place")
    role = col("entry.role")
    part = expr(f"place div {part_turns}")
    part_starts_df = indexed_df.filter(
        (turn_index % part_turns == 0) & (turn_index > 0)
    )
    part_ends_df = indexed_df.filter(
        ((turn_index + 1) % part_turns == 0) & (turn_index + 1 < col("group_rows"))
    )
    split_df = (
        indexed_df.select("chat", "entry", part.alias("part"))
        .unionByName(
            part_starts_df.select(
                "chat", (part - 1).alias("part"), role.alias("role_after")
            ),
            True,
        )
        .unionByName(
            part_ends_df.select(
                "chat", (part + 1).alias("part"), role.alias("role_before")
            ),
            True,
        )
        .withColumn("divided", lit(True))
    )
    return (
        long_chats.join(rows, "left_anti").withColumns(defaults).unionByName(split_df)
    )


def _merge_same_role(entries: Column) -> Column:
    def append_turn(messages: Column, entry: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged_message = last_message.withField(
            "texts", array_append(last_message.texts, entry.text)
        )
        new_message = struct(entry.role.alias("role"), array(entry.text).alias("texts"))
        previous_messages = F.slice(messages, 1, size(messages) - 1)
        return when(
            last_message.role == entry.role,
            array_append(previous_messages, merged_message),
        ).otherwise(array_append(messages, new_message))

    return aggregate(entries, array().cast(_MESSAGES_TYPE), append_turn)


def _format_turns(target_role: str) -> Column:
    """Build one struct per turn with its escaped text, opening and closing markers, and training flag."""

    def format_message(message: Column, message_index: Column) -> Column:
        is_continuation = (message_index == 0) & message.role.eqNullSafe(
            col("role_before")
        )
        has_continuation = (
            message_index == size("messages") - 1
        ) & message.role.eqNullSafe(col("role_after"))
        role = replace(escape(message.role), lit("\n"), lit(LINE_BREAK_IN_ROLE))
        header = concat(lit(START), role, lit("\n"))
        return transform(
            message.texts,
            lambda text, i: struct(
                when((i == 0) & ~is_continuation, header)
                .otherwise(SEPARATOR)
                .alias("opening"),
                escape(text).alias("body"),
                when((i == size(message.texts) - 1) & ~has_continuation, END)
                .otherwise("")
                .alias("closing"),
                (message.role == target_role).alias("trained"),
            ),
        )

    return flatten(transform("messages", format_message))


def _loss_spans(formatted_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.chars + F.length(turn.opening)
        length = F.length(turn.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn.trained, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(
            (start + length + F.length(turn.closing)).alias("chars"),
            spans.alias("spans"),
        )

    initial_state = struct(
        lit(0).alias("chars"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(
        formatted_turns, initial_state, accumulate_spans, lambda acc: acc.spans
    )

"""Chat formatting by perspective rotation: one training example per conversation participant.

Each example treats one speaker as the assistant, whose messages are trained on, and the others as
named users. Only built-in expressions are used, and each message is shuffled once unless its
conversation is too long for one row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from placeweave.llm.frames import broadcast_if_small
from placeweave.llm.words import text_or_empty
from placeweave.operators.ranking import with_row_number
from placeweave.schemas import require_columns

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
MAX_TURNS = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a message, by default ``<|im_start|>user name=ann\\n...<|im_end|>``."""

    before_role: str = "<|im_start|>"
    before_name: str = " name="
    before_content: str = "\n"
    after_content: str = "<|im_end|>"
    after_message: str = "\n"


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` once per participant.

    ``role`` identifies the speaker; ``system`` keeps its role and is not a participant. The result
    has ``conv_id``, ``part``, ``speaker``, ``messages`` (``role``, ``name``, ``content``,
    ``trained``), the rendered ``text``, and ``loss_spans``: the ``[start, end)`` character ranges
    to train on, covering the speaker's message contents and end delimiters. Spans are computed
    from lengths, so template delimiters inside a message cannot affect them.

    A conversation with more than ``max_turns`` messages is split into parts numbered from 0, each
    rendered for its own participants. Messages are never dropped or truncated: duplicate rows
    become duplicate messages, and a part with no participants is rendered once with a null speaker.
    Ties on ``turn`` are broken by speaker and text hash, and null turns sort last. Null text is
    treated as empty, a null role becomes a user named ``unknown``, and rows with a null ``conv_id``
    form one conversation. Whitespace in names is replaced with ``_``. Other columns are ignored.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    if max_turns < 1:
        raise ValueError(f"a part needs room for a message: {max_turns}")
    participants = array_except("said.speaker", array(lit(SYSTEM_ROLE), lit(None)))
    examples = _chunk_conversations(turns, max_turns).withColumn(
        "speaker", explode_outer(participants)
    )
    examples = examples.withColumn(
        "messages", transform("said", _to_speaker_perspective)
    )
    rendered = transform("messages", lambda message: _render_message(message, template))
    return examples.select(
        "key.conv_id",
        "part",
        "speaker",
        "messages",
        concat_ws("", rendered).alias("text"),
        _loss_spans(col("messages"), template).alias("loss_spans"),
    )


def _chunk_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect the ordered messages into ``said`` for each conversation ``key`` and ``part``."""
    messages = turns.select(
        struct("conv_id").alias("key"),
        struct(isnull("turn"), "turn", "role", xxhash64(text_or_empty())).alias(
            "place"
        ),
        col("role").alias("speaker"),
        text_or_empty().alias("content"),
    )
    turn_counts = messages.groupBy("key").count()
    oversized_keys = broadcast_if_small(
        turn_counts.filter(col("count") > max_turns).select("key")
    )
    single_part = messages.join(oversized_keys, "key", "left_anti").withColumn(
        "part", lit(0)
    )
    # The source partition id breaks ties between exact duplicates so the sort can distribute them.
    oversized = messages.join(oversized_keys, "key", "left_semi").withColumn(
        "origin", spark_partition_id()
    )
    chunked = with_row_number(oversized, ["key"], ["place", "origin"])
    chunked = chunked.selectExpr(
        *messages.columns, f"(rank_no - 1) DIV {max_turns} AS part"
    )
    sorted_messages = sort_array(collect_list(struct("place", "speaker", "content")))
    return (
        single_part.union(chunked)
        .groupBy("key", "part")
        .agg(sorted_messages.alias("said"))
    )


def _to_speaker_perspective(message: Column) -> Column:
    is_assistant = coalesce(message.speaker == col("speaker"), lit(False))
    role = (
        when(is_assistant, "assistant")
        .when(message.speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise("user")
    )
    name = regexp_replace(coalesce(message.speaker, lit(UNKNOWN_SPEAKER)), r"\s", "_")
    return struct(
        role.alias("role"),
        when(role == "user", name).alias("name"),
        message.content.alias("content"),
        is_assistant.alias("trained"),
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    role_and_name = concat_ws(template.before_name, message.role, message["name"])
    return concat(
        lit(template.before_role), role_and_name, lit(template.before_content)
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.after_content + template.after_message)
    return concat(_render_header(message, template), message.content, suffix)


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + length(_render_header(message, template))
        end = start + length(message.content) + len(template.after_content)
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + len(template.after_message)).alias("length"),
            when(message.trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(messages, initial, accumulate_spans).spans

"""Convert multi-speaker conversations into chat training examples by rotating the assistant role.

Each participant is rendered once as the assistant, with the others as named users. The loss mask
covers only the assistant's messages. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.integers import int_div
from tillcast.llm.frames import broadcast_if_small, named, as_string
from tillcast.operators.ordering import rank_rows
from tillcast.parallel import most_shuffle_tasks
from tillcast.sources.storage import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    system_speakers: Sequence[str] = ("system",)

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def header(self, speaker: Column, perspective: Column) -> Column:
        name = F.translate(
            self.defused(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER))), "\n\r", "  "
        )
        role = (
            F.when(speaker == perspective, "assistant")
            .when(speaker.isin(list(self.system_speakers)), "system")
            .otherwise(F.concat(F.lit("user name="), name))
        )
        return F.concat(F.lit(self.opening), role, F.lit("\n"))


def _split_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts by message count, regardless of turn numbering.

    Boundaries are computed without shuffling text. Duplicate messages count once and are assigned
    to the same part.
    """
    turns_df = turns_df.withColumn("key", F.xxhash64("conv_id"))
    counts_df = turns_df.groupBy("key").count()
    oversized_df = materialize(
        counts_df.filter(F.col("count") > part_turns), "long-conversations"
    )
    n_rows = oversized_df.agg(F.sum("count")).first()[0]
    if not n_rows:
        return turns_df.withColumn("part", F.lit(0).cast("bigint"))

    turns_df = turns_df.withColumn(
        "digest", F.xxhash64("key", "turn", "speaker", "text")
    )
    messages_df = turns_df.join(broadcast_if_small(oversized_df), "key")
    messages_df = messages_df.select("key", "turn", "speaker", "digest").distinct()
    order_by = F.asc_nulls_last("turn"), F.col("speaker"), F.col("digest")
    n_blocks = min(n_rows // part_turns, most_shuffle_tasks(turns_df.sparkSession))
    ranked_df = rank_rows(messages_df, ["key"], order_by, "place", n_rows, n_blocks)
    parts_df = ranked_df.select(
        "digest", int_div(F.col("place"), part_turns).alias("part")
    )
    parts_df = broadcast_if_small(materialize(parts_df.filter("part > 0"), "parts"))
    return turns_df.join(parts_df, "digest", "left").fillna(0, "part")


def _mask_spans(messages: Column) -> Column:
    """Return the character spans of assistant messages, excluding headers and trailing newlines."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(message["header"])
        end = start + F.length(message["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message["trained"], F.array_append(acc["spans"], span))
        return F.struct(
            (end + 1).alias("at"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial_state, accumulate_spans)["spans"]


def rotate_perspectives(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Build one example per conversation and participant from ``conv_id, turn, text`` rows.

    The output columns are ``conv_id, part, perspective``, the rendered ``text``, ``turn_mask``
    (one flag per message) and ``mask_spans`` (zero-based, end-exclusive character offsets). Each
    span includes the closing marker so that the model learns to stop.

    Conversations longer than ``part_turns`` messages are split into zero-indexed parts of that
    size, each rendered for its own speakers. Turn numbers only set the order and may have gaps.

    Exact duplicate rows are deduplicated. Ties on turn are broken by speaker and text, or by the
    text's hash across a part boundary. Null turns sort last, null text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. System speakers and the null speaker
    (rendered as a user named ``unknown``) never take the assistant role, so a conversation with
    only those speakers produces no examples.
    """
    turns_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        named(speaker_col).cast("string").alias("speaker"),
        F.coalesce(as_string(), F.lit("")).alias("text"),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    message = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", "speaker", body.alias("body")
    )
    group_keys = "conv_id", "part"
    parts = _split_conversations(turns_df, part_turns).groupBy(*group_keys)
    parts = parts.agg(F.sort_array(F.collect_set(message)).alias("messages"))

    system_speakers = F.array(*map(F.lit, template.system_speakers)).cast(
        "array<string>"
    )
    participants = F.array_except(F.array_compact("messages.speaker"), system_speakers)
    perspective = F.col("perspective")
    rendered = F.transform(
        "messages",
        lambda message: F.struct(
            template.header(message["speaker"], perspective).alias("header"),
            message["body"].alias("body"),
            message["speaker"].eqNullSafe(perspective).alias("trained"),
        ),
    )
    rotated_df = parts.withColumn("perspective", F.explode(participants)).withColumn(
        "seen", rendered
    )
    lines = F.transform("seen", lambda m: F.concat(m["header"], m["body"], F.lit("\n")))
    return rotated_df.select(
        *group_keys,
        perspective,
        F.array_join(lines, "").alias("text"),
        F.col("seen.trained").alias("turn_mask"),
        _mask_spans(F.col("seen")).alias("mask_spans"),
    )

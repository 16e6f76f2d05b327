r"""Convert conversations into training examples, one per assistant reply.

A turn is serialized as `### role: text</turn>` plus a newline. In roles and texts, a backslash is
escaped as `\b`, `</turn>` as `\e` and `###` as `\h`; in roles, a colon is also escaped as `\c`.
This prevents delimiter injection and lets every example be parsed back losslessly.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    inline,
    lead,
    length,
    lit,
    max_by,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from questlens.llm.corpus import null_to_empty
from questlens.operators.skew import repartition_for_explode

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
_TEXT_ESCAPES = (("\\", r"\b"), ("</turn>", r"\e"), ("###", r"\h"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", r"\c"))

_EXAMPLES_PER_BLOCK = 32


class ChatExamples(NamedTuple):
    """Examples split by conversation length. `short` remains partitioned by `conv_id`."""

    short: DataFrame
    long: DataFrame


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per `target_role` turn: all prior turns as context, then the reply.

    `turns` has `conv_id`, `turn`, `role` and `text`. The output has `conv_id`, `n_turns`, `text`
    and the loss mask `loss_start`, `loss_end`: a half-open range of code points covering only the
    reply's text. With `keep_unanswered`, a conversation that doesn't end with a reply produces an
    extra example containing all its turns, with an empty mask.

    Null roles and texts are treated as empty. Turns are ordered by `turn` (nulls last), then role
    and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input gives empty output. Nothing is
    truncated, so each conversation, like its last example, must fit in one string. Examples for
    long conversations are generated across multiple tasks.
    """
    short, long = expand_replies_by_length(turns, target_role, keep_unanswered)
    return short.unionByName(long)


def expand_replies_by_length(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> ChatExamples:
    """Return the examples of `expand_replies`, split into short and long conversations.

    Grouping each part by conversation separately shuffles only the examples of long conversations.
    """
    transcripts = _build_transcripts(turns, target_role, keep_unanswered)
    is_long = size("targets") > _EXAMPLES_PER_BLOCK
    block_starts = sequence(lit(1), size("targets"), lit(_EXAMPLES_PER_BLOCK))
    blocks = (
        transcripts.filter(is_long)
        .withColumn("first", explode(block_starts))
        .withColumn("targets", F.slice("targets", col("first"), _EXAMPLES_PER_BLOCK))
        .withColumn(
            "transcript", _transcript_prefix(element_at("targets", -1)["loss_end"])
        )
    )
    return ChatExamples(
        short=_explode_examples(transcripts.filter(~is_long)),
        long=_explode_examples(repartition_for_explode(blocks, "conv_id", "first")),
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text into an array of unescaped (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPEN) + 1)), _AFTER_ROLE, 2)
        return struct(
            _unescape(parts[0], _ROLE_ESCAPES).alias("role"),
            _unescape(parts[1], _TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(example, _CLOSE), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to reconcile examples with their source.

    `n_turns` and `turns_sha256` (role, newline, text, newline for each turn) come from parsing
    the longest example. `loss_chars` and `loss_sha256` cover the unescaped text in all loss masks,
    in order. `formatted_chars` is the total length of all `n_examples` examples.
    """
    start = col("loss_start")
    end = col("loss_end")
    loss_text = substring("text", (start + 1).cast("int"), (end - start).cast("int"))
    reply = struct("n_turns", _unescape(loss_text, _TEXT_ESCAPES).alias("text"))
    conversations = examples.groupBy("conv_id").agg(
        parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(sort_array(collect_list(reply))["text"], "").alias("loss"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's formatted `transcript` and the `targets` where its examples end."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    role = _escape(col("role"), _ROLE_ESCAPES)
    body = _escape(col("text"), _TEXT_ESCAPES)
    is_reply = col("role") == target_role
    formatted_turns = (
        turns.select("conv_id", "turn", null_to_empty("role"), null_to_empty("text"))
        .withColumn(
            "piece", concat(lit(_OPEN), role, lit(_AFTER_ROLE), body, lit(_CLOSE))
        )
        .select(
            "conv_id",
            "piece",
            row_number().over(turn_window).cast("long").alias("n_turns"),
            (F.sum(length("piece")).over(running_window) - len(_CLOSE)).alias(
                "loss_end"
            ),
            when(is_reply, length(body)).otherwise(0).alias("loss_length"),
            (
                is_reply | lead("role").over(turn_window).isNull() & keep_unanswered
            ).alias("wanted"),
        )
    )

    loss_start = (col("loss_end") - col("loss_length")).alias("loss_start")
    target = when(col("wanted"), struct("n_turns", loss_start, "loss_end"))
    sorted_turns = sort_array(collect_list(struct("n_turns", "piece")))["piece"]
    return formatted_turns.groupBy("conv_id").agg(
        array_join(sorted_turns, "").alias("transcript"),
        sort_array(collect_list(target)).alias("targets"),
    )


def _explode_examples(transcripts: DataFrame) -> DataFrame:
    return (
        transcripts.select("conv_id", "transcript", inline("targets"))
        .withColumn("text", _transcript_prefix(col("loss_end")))
        .select("conv_id", "n_turns", "text", "loss_start", "loss_end")
    )


def _transcript_prefix(loss_end: Column) -> Column:
    """Truncate the transcript after the closing delimiter that follows `loss_end`."""
    return substring("transcript", 1, (loss_end + len(_CLOSE)).cast("int"))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in reversed(escapes):
        text = replace(text, lit(escaped), lit(raw))
    return text

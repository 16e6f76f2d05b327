"""Test expanding conversations into training examples. All chat turns are synthetic."""

import hashlib
import itertools

from pyspark.sql.functions import lit

from questlens.llm.chat import (
    audit_examples,
    expand_replies,
    expand_replies_by_length,
    parse_turns,
)
from tests.llm.helpers import collect_by_key, make_df, uses_python_workers

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    rows = [(1, turn, role, f"🙂{turn}") for turn, role in enumerate(roles)]
    result = expand_replies(make_df(spark, rows[::-1], TURNS_SCHEMA))
    first, second = result.orderBy("n_turns").collect()
    assert (
        first.text
        == "### system: 🙂0</turn>\n### user: 🙂1</turn>\n### assistant: 🙂2</turn>\n"
    )
    assert (
        second.text == first.text + "### user: 🙂3</turn>\n### assistant: 🙂4</turn>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "🙂2",
        "🙂4",
    ]
    assert not uses_python_workers(audit_examples(result))


def test_delimiter_and_escape_combinations_round_trip(spark):
    parts = ["\\", "#", "###", "</turn>", "\n", ": ", "b", "e", "h", "c", ""]
    texts = sorted(
        {"".join(combination) for combination in itertools.product(parts, repeat=3)}
    )
    rows = [(n, 0, text, text) for n, text in enumerate(texts)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    examples_df = expand_replies(make_df(spark, rows, TURNS_SCHEMA)).withColumn(
        "turns", parse_turns("text")
    )
    examples = collect_by_key(examples_df, "conv_id")
    for conv_id, text in enumerate(texts):
        turns = [(turn["role"], turn["text"]) for turn in examples[conv_id]["turns"]]
        assert turns == [(text, text), ("assistant", text)]
        assert (
            examples[conv_id]["text"].count("###")
            == examples[conv_id]["text"].count("</turn>")
            == 2
        )


def test_edge_case_conversations_round_trip(spark):
    conversations = {
        None: [(0, "assistant", "no id")],
        1: [(0, "user", "never answered")],
        2: [
            (0, None, None),
            (1, "assistant", None),
            (1, "user", "tie"),
            (None, "assistant", "z"),
        ],
        3: [(0, "assistant", "twice")] * 2 + [(5, "user", "long " * 200_000)],
        4: [(turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(150)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["piece", "n_turns"], lit(0))
    )
    audit = collect_by_key(
        audit_examples(expand_replies(turns_df, keep_unanswered=True)), "conv_id"
    )
    for conv_id, expected_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in expected_turns
        )
        replies = "".join(
            text or "" for _, role, text in expected_turns if role == "assistant"
        )
        row = audit[conv_id]
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(expected_turns),
            sha256(transcript),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(replies),
            sha256(replies),
        )
    assert [audit[conv_id]["n_examples"] for conv_id in conversations] == [
        1,
        1,
        2,
        3,
        75,
    ]
    assert audit[1]["formatted_chars"] == len("### user: never answered</turn>\n")
    assert expand_replies(turns_df).filter("conv_id = 1").isEmpty()


def test_only_long_conversations_are_shuffled_twice(spark):
    rows = [
        (size, turn, "assistant", f"t{turn}")
        for size in (1, 32, 33)
        for turn in range(size)
    ]
    short_df, long_df = map(
        audit_examples, expand_replies_by_length(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert (
        short_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert {row.conv_id: row.n_examples for row in short_df.collect()} == {1: 1, 32: 32}
    assert {row.conv_id: row.n_examples for row in long_df.collect()} == {33: 33}


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(expand_replies(make_df(spark, [], TURNS_SCHEMA))).collect() == []
    )

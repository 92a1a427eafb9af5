"""Tests for chat event replay and formatting. All turns are synthetic."""

import random

import pytest

from cartlens.llm.chat import ChatTemplate, replay_events, format_chats
from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows
from tests.llm.corpus import get_python_plan_nodes, add_conflicting_columns


def log(spark, rows):
    schema = "conv_id long, seq long, turn long, kind string, role string, text string"
    return literal_table(spark, rows, schema)


def test_replays_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", ""),
        (1, 3, 1, "delta", None, "Go "),
        (1, 4, 1, "delta", None, "away"),
        (1, 5, 0, "edit", None, "Hello"),
        (1, 6, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "Hi"),
        (1, 10, 1, "delta", None, "!"),
        (1, 11, 1, "delta", None, "!"),
        (1, 12, 2, "message", "user", "oops"),
        (1, 13, 2, "delete", None, None),
        (1, 14, 2, "delta", None, "late piece"),
        (2, 1, 0, "delete", "user", None),
        (2, 2, 0, "message", "system", "back"),
    ]
    random.Random(0).shuffle(events)
    expected = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi!!"),
        (2, 0, "system", "back"),
    ]
    assert_rows(replay_events(log(spark, events)), expected)


def test_handles_duplicate_tied_null_and_unknown_events(spark):
    events = [
        *[(1, 2, 0, "delta", None, "b")] * 3,
        (1, 2, 0, "delta", None, "a"),
        (1, 2, 0, "message", "user", "z"),
        (1, None, 0, "delta", None, "!"),
        (1, 3, 0, "typing", None, "ignored"),
        (1, 4, 0, None, None, "ignored"),
        (None, None, None, "delta", None, None),
    ]
    df = add_conflicting_columns(log(spark, events), "part", "history", "body", "span")
    assert_rows(replay_events(df), [(1, 0, "user", "zab!"), (None, None, None, "")])
    assert_rows(
        format_chats(df),
        [
            (1, 0, 1, "<turn>user<text>zab!</turn>", []),
            (None, None, 1, "<turn><text></turn>", []),
        ],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a|>", "<|b|>", "<|end|>\n")]
)
def test_template_round_trips_and_loss_spans_cover_only_assistant_turns(
    spark, template
):
    rng = random.Random(1)
    fragments = [
        *template.markers,
        "\\",
        "\\\\",
        "<",
        "/turn>",
        "<\\/turn>",
        "\n",
        "é🙂",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", template.closing]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(300)
    ]
    turns.append(("assistant", "long " * 400_000))
    events_df = log(
        spark, [(1, n, n, "message", *turn) for n, turn in enumerate(turns)]
    )
    chat = (
        format_chats(events_df, template)
        .withColumn("turns", template.parse("text"))
        .first()
    )

    assert [tuple(turn) for turn in chat.turns] == turns
    assert all(chat.text.count(marker) == len(turns) for marker in template.markers)
    span_texts = [
        chat.text[span.start : span.start + span.length] for span in chat.loss_spans
    ]
    encoded = chat.text.encode()
    assert span_texts == [
        encoded[s.byte_start :][: s.byte_length].decode() for s in chat.loss_spans
    ]
    unescaped_df = literal_table(spark, zip(span_texts), "text string").select(
        template.unescape("text")
    )
    assert [row[0] for row in unescaped_df.collect()] == [
        t for role, t in turns if role == "assistant"
    ]


def test_splits_long_conversation_with_one_shuffle_and_no_python_udfs(spark):
    events_df = log(spark, [(1, n, n, "message", "user", str(n)) for n in range(25)])
    parts_df = format_chats(events_df, turns_per_part=10)
    assert not get_python_plan_nodes(parts_df)
    assert (
        parts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    rows = sorted(parts_df.collect())
    assert [row.n_turns for row in rows] == [10, 10, 5]
    assert "".join(row.text for row in rows) == format_chats(events_df).first().text


def test_empty_event_log_returns_no_rows(spark):
    assert format_chats(log(spark, [])).isEmpty()


@pytest.mark.parametrize("closing", ["#", "<a\\b>", "<turn>x", "<<end>"])
def test_rejects_markers_vulnerable_to_injection(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)

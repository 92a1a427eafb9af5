"""Convert chat event logs to training text with a loss mask, using only built-in Spark functions.

A log has the columns conv_id, seq, turn, kind, role and text. `turn` identifies the message an
event belongs to within its conversation, and `seq` orders the events. The event kinds are:

    message      starts a message with its role and initial text
    delta        appends a streamed chunk of text
    edit         replaces the text
    regenerate   discards the current response and restarts it
    delete       removes the message until it is restarted
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, sort_key
from cartlens.llm.text import bind, sanitize_text

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

# Events with the same sequence number are applied in this order.
_EVENT_KINDS = [MESSAGE, REGENERATE, DELTA, EDIT, DELETE]
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text and `closing`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker. This is reversible and prevents a text from closing its own turn or
    injecting another.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: Collection[str] = ("assistant",)

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.markers}
        for marker in self.markers:
            overlaps = sum(other.startswith(marker) for other in self.markers) > 1
            if (
                len(marker) < 2
                or _ESCAPE in marker
                or overlaps
                or first_chars & set(marker[1:])
            ):
                raise ValueError(
                    f"{marker!r} is too short, has a backslash or overlaps a marker"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The opening, separator and closing markers."""
        return self.opening, self.separator, self.closing

    def escape(self, text: ColumnOrName) -> Column:
        """Escape backslashes and markers in the text. Null becomes an empty string."""
        text = F.replace(sanitize_text(text), F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for marker in self.markers:
            text = F.replace(
                text, F.lit(marker), F.lit(marker[0] + _ESCAPE + marker[1:])
            )
        return text

    def unescape(self, text: ColumnOrName) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, rendered: ColumnOrName) -> Column:
        """Parse a rendered conversation into an array of (role, text) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.separator, 1), self.opening, -1
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(rendered, re.escape(self.closing)), ""), parse_turn
        )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Replay an event log and render the final messages, using a single shuffle.

    Returns one row per conversation and `part`, a range of `turns_per_part` turn numbers, so no
    task has to hold an unbounded conversation. Concatenating the parts in order gives the full
    conversation. The other columns are n_turns, text and loss_spans. For each turn of a trained
    role, loss_spans locates its escaped text within the part: zero-based start and length in code
    points, and byte_start and byte_length in UTF-8 bytes.

    Event edge cases are handled as in `replay_events`. A null role or text is rendered as an empty
    string, text is never truncated, and an empty log returns no rows.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    partitioned_events = (
        _filter_known_events(events).select("*", part).repartition("conv_id", "part")
    )
    return _render_messages(
        _fold(partitioned_events, "conv_id", "part", "turn"), template
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final messages: conv_id, turn, role and text.

    Duplicate events are applied once. Ties on seq are broken by kind (message, regenerate, delta,
    edit, delete) and then by text; a null seq sorts last. The latest non-null role is used, and
    null text is treated as empty. A null conv_id or turn is a valid grouping key. Events with a
    null or unknown kind are ignored, as are extra columns.
    """
    return _fold(_filter_known_events(events), "conv_id", "turn")


def _filter_known_events(events: DataFrame) -> DataFrame:
    columns = [
        "conv_id",
        "seq",
        "turn",
        "kind",
        "role",
        sanitize_text("text").alias("text"),
    ]
    return events.select(*columns).filter(F.col("kind").isin(_EVENT_KINDS))


def _fold(events: DataFrame, *group_keys: str) -> DataFrame:
    def resolve_final_state(history: Column) -> Column:
        resets = F.transform(
            history, lambda event, i: F.when(event["kind"] != DELTA, i)
        )
        active_events = F.slice(
            history, F.coalesce(F.array_max(resets), F.lit(0)) + 1, F.size(history)
        )
        role = F.try_element_at(F.array_compact(history["role"]), F.lit(-1))
        state = F.struct(
            role.alias("role"), F.array_join(active_events["text"], "").alias("text")
        )
        return F.when(active_events[0]["kind"] != DELETE, F.array(state))

    order = sort_key("seq", F.array_position(F.lit(_EVENT_KINDS), F.col("kind"))).alias(
        "order"
    )
    history = F.sort_array(F.collect_set(F.struct(order, "text", "role", "kind")))
    histories = events.groupBy(*group_keys).agg(history.alias("history"))
    return histories.select(
        *group_keys, F.inline(bind(F.col("history"), resolve_final_state))
    )


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    body = F.col("body")
    closing = F.lit(template.closing)
    header = [
        F.lit(template.opening),
        template.escape("role"),
        F.lit(template.separator),
    ]
    turns = messages.withColumn("body", template.escape("text")).select(
        "conv_id",
        "part",
        "turn",
        F.concat(*header, body, closing).alias("rendered"),
        F.col("role").isin(list(template.trained_roles)).alias("trained"),
        F.length(body).alias("length"),
        F.octet_length(body).alias("byte_length"),
    )
    window = Window.partitionBy("conv_id", "part").orderBy("turn")
    start, byte_start = (
        (
            F.sum(length_fn("rendered")).over(window)
            - length_fn(closing)
            - F.col(length_col)
        ).cast("int")
        for length_fn, length_col in (
            (F.length, "length"),
            (F.octet_length, "byte_length"),
        )
    )
    span = F.struct(
        start.alias("start"), "length", byte_start.alias("byte_start"), "byte_length"
    )
    return (
        turns.withColumn("span", F.when(F.col("trained"), span))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "rendered", "span"))).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            "part",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.rendered", "").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )

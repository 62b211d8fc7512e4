"""Format chat event logs as training text with a loss mask, and parse the formatted text back into turns.

The event schema is (conv_id, turn, message_id, seq, kind, role, text). A message is keyed by (conv_id, turn,
message_id); `message_id` orders messages within a turn and `seq` orders events within a message. The event kinds are:

- `start`, `edit` and `regenerate` overwrite the message's text;
- `delta` appends a streamed chunk;
- `delete` removes the message until a later event overwrites its text.

The log is shuffled once. Long conversations are split into parts of consecutive turns, which are aggregated and
rendered independently. Concatenating the parts in order gives the full conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.errors import InputError, require_at_least, require_columns
from linkloom.llm.tables import LookupTable
from linkloom.llm.text import null_to_empty

EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
RESET_EVENT_KINDS = ("start", "edit", "regenerate", "delete")

_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start` + role + `role_end` + text + `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every marker and
    `reserved` string. This prevents message content from injecting a turn, and `unescape` restores the original.
    """

    turn_start: str = "<s>"
    role_end: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token
            for token in (*self._markers, *self.reserved)
        ):
            raise InputError(
                "a control string needs two characters or more, and no backslash"
            )
        suffixes = [
            marker[start:] for marker in self._markers for start in range(len(marker))
        ]
        for marker in self._markers:
            if (
                sum(
                    marker.startswith(suffix) or suffix.startswith(marker)
                    for suffix in suffixes
                )
                > 1
            ):
                raise InputError(
                    f"the marker {marker!r} overlaps with itself or another, so turns would be ambiguous"
                )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        control_tokens = (*self._markers, *self.reserved)
        first_char_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return F.regexp_replace(text, rf"\\|{first_char_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: str | Column) -> Column:
        """Parse formatted text into an array of (role, text) turns."""

        def parse_turn(chunk: Column) -> Column:
            fields = F.split(
                F.substr(chunk, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_masked(self, formatted: str | Column, spans: str | Column) -> Column:
        """Extract, unescape and concatenate the text covered by the loss mask spans."""
        return F.array_join(
            F.transform(
                spans, lambda s: self.unescape(F.substr(formatted, s.start + 1, s.size))
            ),
            "",
        )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Return (conv_id, part, n_turns, formatted, loss_spans) for each conversation part with a non-deleted message.

    `loss_spans` holds a (start, size) for each message from a trained role, in code points from the start of the part.
    See `resolve_messages` for how duplicate and malformed events are handled.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    body = template.escape(F.col("text"))
    is_trained_role = F.col("role").isin(*template.trained_roles)
    turn = F.struct(
        "turn",
        "message_id",
        header.alias("head"),
        body.alias("body"),
        is_trained_role.alias("trained"),
    )
    messages = resolve_messages(events, turns_per_part)
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn["head"])
        size = F.length(turn.body)
        spans = F.when(
            turn.trained,
            F.array_append(
                acc.spans, F.struct(start.alias("start"), size.alias("size"))
            ),
        )
        end = start + size + len(template.turn_end)
        return F.struct(end.alias("end"), spans.otherwise(acc.spans).alias("spans"))

    initial_acc = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start int, size int>>").alias("spans"),
    )
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(turn["head"], turn.body, F.lit(template.turn_end)),
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(rendered, "").alias("formatted"),
        F.aggregate(
            "turns", initial_acc, accumulate_spans, lambda acc: acc.spans
        ).alias("loss_spans"),
    )


def resolve_messages(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay the events and return the final state of each message as (conv_id, part, turn, message_id, role, text).

    Events are deduplicated and unknown kinds are ignored. Ties on `seq` are ordered by kind, then text, with deltas
    last; a null `seq` sorts first. Each message takes its latest non-null role. Null texts and roles become empty
    strings, a null turn sorts last, and a null id is treated as a regular key.
    """
    require_columns(events, "events", *EVENT_COLUMNS)
    require_at_least(1, turns_per_part=turns_per_part)
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    valid_events = (
        events.select(*EVENT_COLUMNS)
        .filter(F.col("kind").isin("delta", *RESET_EVENT_KINDS))
        .withColumn("turn", turn)
    )
    partitioned = valid_events.withColumn(
        "part", F.expr(f"turn div {turns_per_part}")
    ).repartition("conv_id", "part")

    message_keys = ["conv_id", "part", "turn", "message_id"]
    is_delta = (F.col("kind") == "delta").alias("appends")
    event = F.struct("seq", is_delta, "kind", null_to_empty("text").alias("text"))
    latest_first = Window.partitionBy(*message_keys).orderBy(
        event.desc(), F.desc("role")
    )
    is_superseded = F.bool_or(~is_delta).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    role = F.first("role", True).over(
        latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged_events = partitioned.select(
        *message_keys,
        event.alias("event"),
        role.alias("role"),
        is_superseded.alias("voided"),
    )
    messages = (
        flagged_events.filter("voided IS NOT TRUE")
        .groupBy(*message_keys, "role")
        .agg(F.sort_array(F.collect_set("event")).alias("events"))
    )
    active_messages = messages.filter(F.col("events")[0].kind != "delete")
    return active_messages.select(
        *message_keys,
        null_to_empty("role").alias("role"),
        F.array_join("events.text", "").alias("text"),
    )


def compute_chat_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and return one row of sizes and SHA-256 digests per conversation, for auditing.

    `turns_sha256` covers each turn's role and text, each followed by a newline; `loss_sha256` covers the text in the
    loss spans. Partial digests cannot be merged, so this is the only step that holds a whole conversation in one row.
    Only the text of multi-part conversations is shuffled; single-part conversations are hashed map-side.
    """
    # The hashed join key is never null, and a collision only causes an extra conversation to be treated as multi-part.
    keyed = parts.withColumn("conversation", F.xxhash64("conv_id"))
    multipart_lookup = LookupTable.of(
        keyed.filter(F.col("part") != 0)
        .select("conversation", F.lit(True).alias("split"))
        .distinct()
    )
    parsed = multipart_lookup.join(
        keyed.drop("split"), ["conversation"], "left", ["part"]
    ).select(
        "conv_id",
        "part",
        "split",
        template.read_turns("formatted").alias("turns"),
        template.read_masked("formatted", "loss_spans").alias("masked"),
        F.length("formatted").alias("formatted_chars"),
    )
    turns_text = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )

    def compute_digest(text: Column) -> Column:
        single_part_digest = F.max(F.when(F.col("split").isNull(), F.sha2(text, 256)))
        part_texts = F.collect_list(
            F.when(F.col("split"), F.struct("part", text.alias("text")))
        )
        return F.coalesce(
            single_part_digest,
            F.sha2(F.array_join(F.sort_array(part_texts).text, ""), 256),
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        compute_digest(turns_text).alias("turns_sha256"),
        F.sum(F.length("masked")).alias("loss_chars"),
        compute_digest(F.col("masked")).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )

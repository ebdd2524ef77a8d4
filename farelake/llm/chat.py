"""Rebuild conversations from their event logs and render them for training.

A log holds streamed parts, edits and regenerations. Each task reads its conversations in
event order and folds them one at a time into final messages, so memory holds one
conversation. The rendered text marks turns with control strings; the same strings inside
a message are escaped with a backslash after their first character, which
``read_turns`` takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.text import staging_dir

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates; none may come out of a message unescaped.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RESTS = "|".join(re.escape(c[1:]) for c in sorted(CONTROL_STRINGS, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)({_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_RESTS})")
_TURN = re.compile(rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL)
LEARNED_ROLE = "assistant"

EVENT_COLUMNS = ("conv_id", "seq", "kind", "message", "role", "text")
RENDERED_SCHEMA = "conv_id long, n_turns long, formatted string, loss array<struct<first: int, last: int>>"


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.DOTALL)


class Conversation:
    """Final messages of one conversation, built event by event."""

    def __init__(self) -> None:
        self.messages: list[tuple[str, list[str]]] = []
        self.places: dict[str, int] = {}

    def fold(self, kind: str | None, message: str | None, role: str | None, text: str | None) -> None:
        """Apply an event.

        ``delta`` adds text to a message, ``edit`` replaces its text, and ``regenerate`` empties
        it and drops all later messages, since the conversation goes on from there. A message
        that isn't there yet is added at the end; an event without a message id always adds one.
        An unknown kind counts as ``delta``; a null role or text is empty.
        """
        place = self.places.get(message) if message is not None else None
        if place is None:
            place = len(self.messages)
            self.messages.append((role or "", []))
            if message is not None:
                self.places[message] = place
        if kind == "regenerate":
            del self.messages[place + 1 :]
            self.places = {m: p for m, p in self.places.items() if p <= place}
        if kind in ("edit", "regenerate"):
            self.messages[place] = (role or self.messages[place][0], [])
        self.messages[place][1].append(text or "")

    def turns(self) -> list[tuple[str, str]]:
        return [(role, "".join(parts)) for role, parts in self.messages]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the character ranges that training learns from: the assistant's texts."""
    parts, loss, length = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{_escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            loss.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, f"{TURN_END}\n"]
        length += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(_unescape_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _render_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, conversation = None, None

    def rendered() -> tuple:
        turns = conversation.turns()
        return (current, len(turns), *render(turns))

    for batch in batches:
        done = []
        for conv, _, *event in batch.itertuples(index=False, name=None):
            if conversation is None or conv != current:
                if conversation is not None:
                    done.append(rendered())
                current, conversation = conv, Conversation()
            conversation.fold(*event)
        if done:
            yield pd.DataFrame(done, columns=["conv_id", "n_turns", "formatted", "loss"])
    if conversation is not None:
        yield pd.DataFrame([rendered()], columns=["conv_id", "n_turns", "formatted", "loss"])


def render_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: its number of turns, formatted text and learned ranges.

    ``events`` has the columns ``conv_id``, ``seq``, ``kind``, ``message``, ``role``, ``text``;
    others are ignored. Events of equal ``seq`` follow each other by message, role and text, and
    repeated rows count each. Events without a conversation id are left out. An empty log
    gives no rows.
    """
    ordered = events.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("seq").cast("long"), "kind", F.col("message").cast("string"), "role", "text"
    )
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "role", "text")
    return ordered.mapInPandas(_plain_nulls, RENDERED_SCHEMA)


def _plain_nulls(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _render_partition(batch.astype(object).where(batch.notna(), None) for batch in batches)


def _digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.itertuples(index=False):
            turns = read_turns(row.formatted)
            learned = "".join(unescape(row.formatted[part["first"] : part["last"]]) for part in row.loss)
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append(
                (row.conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(row.formatted))
            )
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Render finished conversations to files and return checksums of what reads back from them.

    ``conversations`` has one row per turn (``conv_id``, ``turn``, ``role``, ``text``); each row is
    one event that adds a whole message.
    """
    spark = conversations.sparkSession
    path = staging_dir(spark, "chats")
    missing = F.lit(None).cast("string")
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("delta").alias("kind"), missing.alias("message"), "role", "text")
    render_conversations(events).write.parquet(path)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return spark.read.schema(RENDERED_SCHEMA).parquet(path).mapInPandas(_digests, schema)

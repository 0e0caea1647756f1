"""Cheapest repair of conversations whose messages are missing, empty, repeated, cut off or out of turn."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What each edit costs; a message that stays although it is cut off costs ``CUT_OFF`` more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: Messages repaired at once; longer conversations go on from the open derivations.
BLOCK = 1024

BLANK_CHARACTERS = " \t\n\v\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# A repaired conversation is empty, or an optional system message and pairs of user and assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
COMPLETE = (START, AFTER_ASSISTANT)
NEXT = {START: ("user", AFTER_USER), AFTER_SYSTEM: ("user", AFTER_USER), AFTER_USER: ("assistant", AFTER_ASSISTANT),
        AFTER_ASSISTANT: ("user", AFTER_USER)}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = f"conv_id long, role string, text string, report struct<{_REPORT.replace(' ', ':').replace(',:', ',')}>"


class Message(NamedTuple):
    role: str
    text: str
    fault: int


class Derivation(NamedTuple):
    """The cheapest way to an item; compared by cost, then by the edits' initials."""

    cost: int
    audit: str
    done: int
    state: int


def after_keeping(state: int, role: str) -> int | None:
    """Where keeping a message of that role leads, if it may stand here."""
    if state == START and role[:1] == "s":
        return AFTER_SYSTEM
    expected, following = NEXT[state]
    return following if role[:1] == expected[0] else None


def deductions(item: Derivation, messages: list[Message]) -> Iterator[Derivation]:
    """All items that one more edit gives."""
    cost, audit, done, state = item
    following = NEXT[state][1]
    yield Derivation(cost + INSERT, audit + "I", done, following)
    if done < len(messages):
        message = messages[done]
        yield Derivation(cost + DELETE, audit + "D", done + 1, state)
        if message.fault not in (BLANK, DUPLICATE):
            cost += CUT_OFF if message.fault == TRUNCATED else 0
            yield Derivation(cost + REROLE, audit + "R", done + 1, following)
            kept = after_keeping(state, message.role)
            if kept is not None:
                yield Derivation(cost + KEEP, audit + "K", done + 1, kept)


def lightest(messages: list[Message], axioms: Iterable[Derivation], last: bool) -> list[Derivation]:
    """Knuth's lightest derivations by an agenda, from ``axioms`` over ``messages``.

    An item says that so many messages are dealt with and which state that left.  Every edit makes
    an item's cost and audit no smaller, and keeps their order, so an item is final when it is first taken
    from the agenda.  With ``last``, ends at the first complete conversation; otherwise gives the final
    derivation of each state after all messages.
    """
    agenda: list[Derivation] = []
    for axiom in axioms:
        heappush(agenda, axiom)
    final: set[tuple[int, int]] = set()
    ends = []
    while agenda:
        item = heappop(agenda)
        if (item.done, item.state) in final:
            continue
        final.add((item.done, item.state))
        if item.done == len(messages):
            if last and item.state in COMPLETE:
                return [item]
            ends.append(item)
        for deduced in deductions(item, messages):
            if (deduced.done, deduced.state) not in final:
                heappush(agenda, deduced)
    return ends


def apply_edits(edits: str, messages: list[Message], state: int) -> tuple[list[tuple[str, str]], int, int]:
    """The repaired ``(role, text)`` pairs, how many messages the edits used, and the state they left."""
    repaired, used = [], 0
    for edit in edits:
        role, following = NEXT[state]
        if edit == "I":
            repaired.append((role, ""))
            state = following
            continue
        message = messages[used]
        used += 1
        if edit == "K":
            repaired.append((message.role, message.text))
            state = after_keeping(state, message.role)
        elif edit == "R":
            repaired.append((role, message.text))
            state = following
    return repaired, used, state


class _Conversation:
    """One conversation read message by message, in order; edits that all open derivations share are carried out."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.messages: list[Message] = []
        self.dealt = 0
        self.state = START
        self.open = [Derivation(0, "", 0, START)]
        self.audit: list[str] = []
        self.faults = [0, 0, 0, 0]
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.last_role = None

    def add(self, turn: int | None, message: Message) -> list[tuple[str, str]]:
        if self.last_role is not None and self.last_role[:1] + message.role[:1] not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.last_role = message.role
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        self.faults[message.fault] += 1
        self.messages.append(message)
        return self.advance(last=False) if len(self.messages) - self.dealt >= BLOCK else []

    def advance(self, last: bool) -> list[tuple[str, str]]:
        """Go on to the last message read; gives the messages that no open derivation tells apart."""
        self.open = [item._replace(done=item.done + self.dealt) for item in lightest(
            self.messages[self.dealt:], [item._replace(done=0) for item in self.open], last)]
        shared = os.path.commonprefix([item.audit for item in self.open])
        repaired, used, self.state = apply_edits(shared, self.messages, self.state)
        self.messages = self.messages[used:]
        self.dealt = len(self.messages)
        self.open = [item._replace(audit=item.audit[len(shared):]) for item in self.open]
        self.audit.append(shared)
        return repaired

    def report(self) -> dict:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return {"gaps": gaps, "blank": self.faults[BLANK], "duplicate": self.faults[DUPLICATE],
                "truncated": self.faults[TRUNCATED], "illegal": self.illegal, "cost": self.open[0].cost,
                "audit": "".join(self.audit)}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report_type = pa.struct([(field.split()[0], pa.string() if field.endswith("string") else pa.int64())
                             for field in _REPORT.split(", ")])
    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("report", report_type)])

    def rows(conversation: _Conversation, repaired: list[tuple[str, str]], last: bool) -> list[dict]:
        out = [{"conv_id": conversation.conv_id, "role": role, "text": text} for role, text in repaired]
        return out + [{"conv_id": conversation.conv_id, "report": conversation.report()}] if last else out

    current = None
    for batch in batches:
        out = []
        for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    out += rows(current, current.advance(last=True), True)
                current = _Conversation(conv_id)
            out += rows(current, current.add(turn, Message(role, text, fault)), False)
        yield pa.RecordBatch.from_pylist(out, schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist(rows(current, current.advance(last=True), True), schema)


def faults(messages: DataFrame) -> DataFrame:
    """Messages ``(conv_id, turn, role, text)``, one conversation together and in order, with their first ``fault``.

    Blank: nothing but white space.  Duplicate: role and text stood earlier.  Truncated: the last character
    that is not white space is no full stop, exclamation or question mark.
    """
    text = F.coalesce("text", F.lit(""))
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                           F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    ending = F.rtrim("text", F.lit(BLANK_CHARACTERS))
    fault = (F.when(ending == "", BLANK).when(F.col("repeated"), DUPLICATE)
             .when(~F.substring(ending, -1, 1).isin(*".!?"), TRUNCATED).otherwise(SOUND))
    return (rows.withColumn("repeated", earlier)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


def repair(messages: DataFrame) -> DataFrame:
    """Repair each conversation of ``(conv_id, turn, role, text)`` messages at the least cost.

    A repaired conversation is empty, or an optional system message followed by pairs of user and assistant.
    Messages are kept, given another role, deleted (blank and repeated ones always) or inserted empty.
    Returns the repaired messages ``(conv_id, role, text)``, those of a conversation together and in order, and after
    them a row whose ``report`` holds the conversation's faults, the cost, and the edits' initials in order
    (``audit``; of equally cheap ones the first by character code).

    Null turns come first; messages of one turn go by role and text.  A null role or text counts as empty; a
    message without a role is never kept as it is.  Messages without a conversation id make up one
    conversation.  Further columns are ignored.  A long conversation is streamed through its task in blocks:
    only messages that open derivations still tell apart are held, and the audit.
    """
    return faults(messages).mapInArrow(_repair, REPAIRED)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, between = hashlib.sha256(), b""
    for batch in batches:
        closed = []
        for role, text, report in zip(*(batch.column(c).to_pylist() for c in ("role", "text", "report"))):
            if report is None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            else:
                closed.append(digest.hexdigest())
                digest, between = hashlib.sha256(), b""
        ends = batch.filter(batch.column("report").is_valid())
        yield pa.RecordBatch.from_arrays([ends.column("conv_id"), ends.column("report"), pa.array(closed, pa.string())],
                                         ["conv_id", "report", "repaired_sha256"])


def repair_reports(messages: DataFrame) -> DataFrame:
    """One row per conversation: its report, and the SHA-256 of its repaired ``role:text`` lines."""
    schema = f"conv_id long, {REPAIRED[REPAIRED.index('report'):]}, repaired_sha256 string"
    return repair(messages).mapInArrow(_checksums, schema).select("conv_id", "report.*", "repaired_sha256")

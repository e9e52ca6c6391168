"""Repair of chats whose turns are damaged: the cheapest edits that give a well-formed conversation.

A conversation is well-formed when its turns are an optional system turn and then
one or more pairs of a user and an assistant turn, or when it has none.  Turns
can be kept, given another role, deleted, or inserted without text.  The cheapest
edits are found turn by turn for every state that the conversation can be in.
Among equally cheap ones the alphabetically first letters win.

Edits are nodes linked to the edit before them, so states share what they have
in common.  A node knows its ancestors 1, 2, 4, ... edits back and a hash of all
edits up to it; two candidates are compared at the end of their longest common
prefix, which these find in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LETTER = r"[^\x20\x09-\x0D]"

# A state is what the conversation's last turn was; each allows some turns next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ALTERNATING = {"su", "ua", "au"}

HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class Edits:
    """A sequence of edits: its last letter, and the sequence before it."""

    __slots__ = ("letter", "length", "hash", "back")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.length, self.hash, self.back = letter, 0, 0, ()
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_MODULUS
            back = [before]
            while len(back[-1].back) >= len(back):
                back.append(back[-1].back[len(back) - 1])
            self.back = tuple(back)

    def first(self, length: int) -> Edits:
        """The sequence's first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.back:
            found.append(node.letter)
            node = node.back[0]
        return "".join(reversed(found))

    def __lt__(self, other: Edits) -> bool:
        """Whether the letters come first in alphabetical order."""
        length = min(self.length, other.length)
        a, b = self.first(length), other.first(length)
        if a.hash == b.hash and same(a, b):
            return self.length < other.length
        x, y = a, b
        for step in reversed(range(len(x.back))):
            if step < len(x.back) and x.back[step].hash != y.back[step].hash:
                x, y = x.back[step], y.back[step]
        if not same(x.back[0], y.back[0]):  # a hash was equal by chance
            return a.letters() < b.letters()
        return x.letter < y.letter


def same(a: Edits, b: Edits) -> bool:
    """Whether two sequences of one length are equal; shared parts are not compared again."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


Found = dict[int, tuple[int, Edits]]


def offer(found: Found, state: int, cost: int, before: Edits, letter: str) -> bool:
    """Notes a way to reach ``state`` if it is better than the one known."""
    known = found.get(state)
    if known is None or cost <= known[0]:
        edits = Edits(before, letter) if letter else before
        if known is None or cost < known[0] or edits < known[1]:
            found[state] = cost, edits
            return True
    return False


def with_inserts(found: Found) -> Found:
    """``found`` with the states that inserted turns lead to."""
    changed = list(found)
    while changed:
        state = changed.pop(0)
        for role, then in NEXT[state].items():
            if then in ROLES and offer(found, then, found[state][0] + COSTS[INSERT], found[state][1], INSERT):
                changed.append(then)
    return found


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the best edits of turns, given as (first letter of the role, fault)."""
    found = with_inserts({START: (0, Edits())})
    for initial, fault in turns:
        after: Found = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, edits) in found.items():
            offer(after, state, cost + COSTS[DELETE], edits, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            for role, then in NEXT[state].items():
                if role == initial:
                    offer(after, then, cost + extra + COSTS[KEEP], edits, KEEP)
                elif then in ROLES:
                    offer(after, then, cost + extra + COSTS[REROLE], edits, REROLE)
        found = with_inserts(after)
    best: Found = {}
    for state in COMPLETE:
        if state in found:
            offer(best, START, *found[state], "")
    return best[START][0], best[START][1].letters()


def turn_rows(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns that belong to a conversation, with a digest of their content to order equal numbers by."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    content = F.sha2(F.concat_ws(":", F.char_length(role), role, text), 256)
    return turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        role.alias("role"), content.alias("content"), text.alias("text"))


def audit_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it and the cheapest repair.

    Columns: conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    (turns by their first fault: no text, one seen before, no mark at the end);
    illegal (neighbours whose roles don't alternate); cost; audit, the edits as
    letters (K keep, R other role, D delete, I insert), in order.  Turns go by
    number, NULL first; those with equal numbers go by their content.  A NULL role
    or text is empty.  Rows without an id are ignored, and so are other columns.
    """
    text = F.col("text")
    fault = (F.when(~F.regexp_like(text, F.lit(LETTER)), BLANK)
             .when(~F.regexp_like(text, F.lit(r"[.!?][\x20\x09-\x0D]*\z")), TRUNCATED))
    rows = (turn_rows(turns, id_col, turn_col, role_col, text_col)
            .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"),
                    F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), "content")
            .repartition("conv_id").sortWithinPartitions("conv_id", "numbered", "turn", "content"))

    def audit(conv: int, chat: list[tuple]) -> tuple:
        seen, judged = set(), []
        for _, _, initial, fault, content in chat:
            judged.append((initial, DUPLICATE if content in seen and fault != BLANK else fault))
            seen.add(content)
        numbers = [turn for turn, numbered, *_ in chat if numbered]
        gaps = numbers[-1] - numbers[0] + 1 - len(set(numbers)) if numbers else 0
        faults = [fault for _, fault in judged]
        illegal = sum(a + b not in ALTERNATING for (a, _), (b, _) in zip(judged, judged[1:]))
        return (conv, gaps, *[faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)], illegal, *cheapest_edits(judged))

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, chat = None, []
        for batch in batches:
            done = []
            for conv, *turn in batch.itertuples(index=False, name=None):
                if conv != held:
                    if chat:
                        done.append(audit(held, chat))
                    held, chat = conv, []
                chat.append(turn)
            yield pd.DataFrame(done, columns=names)
        if chat:
            yield pd.DataFrame([audit(held, chat)], columns=names)

    return rows.mapInPandas(audits, ", ".join(f"{name} {'string' if name == 'audit' else 'long'}" for name in names))


def repaired_turns(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns (conv_id, turn, role, text) after the edits of ``audit_conversations``, numbered from 0.

    Each conversation's turns lie together and in order.
    """
    rows = (turn_rows(turns, id_col, turn_col, role_col, text_col)
            .unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "content")
            .select("conv_id", "role", "text", "audit"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, number, state = "", 0, 0, START
        for batch in batches:
            done = []
            for conv, role, text, edits in batch.itertuples(index=False, name=None):
                if edits is not None:  # comes before its conversation's turns
                    audit, at, number, state = edits, 0, 0, START
                else:
                    if audit[at] == KEEP:
                        state = NEXT[state][role[0]]
                    elif audit[at] == REROLE:
                        state = ASSISTANT if state == USER else USER
                        role = ROLES[state]
                    if audit[at] != DELETE:
                        done.append((conv, number, role, text))
                        number += 1
                    at += 1
                while audit[at:at + 1] == INSERT:
                    state = ASSISTANT if state == USER else USER
                    done.append((conv, number, ROLES[state], ""))
                    number, at = number + 1, at + 1
            yield pd.DataFrame(done, columns=["conv_id", "turn", "role", "text"])

    return rows.mapInPandas(repair, "conv_id long, turn long, role string, text string")

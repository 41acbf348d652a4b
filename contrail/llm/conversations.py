"""Conversations brought to a legal order of roles by the cheapest edits.

A legal conversation is empty or has user and assistant in turns, from a user to an
assistant, after at most one system message. Each turn is kept, given another role or
deleted, and empty turns can be inserted. Blank turns and repeats must go; a kept turn that
breaks off costs extra.

Rows are dealt by conversation and sorted by turn, so one pass over a partition sees every
conversation in order. The pass holds the best edits for each of four states, whatever the
length of the conversation. What leads back to them takes four bytes a turn and goes to disk
when there are many, as do the turns themselves where they are returned.

Roles count by their first letter. Null role and text count as empty. Turns sort with nulls
first, then by role and text. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK = " \t\n\x0b\x0c\r"
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: States: nothing yet, after a system message, after a user, after an assistant.
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: The role that an inserted or renamed turn takes in each state.
NEEDED = ["user", "user", "assistant", "user"]
#: Empty turns that complete a conversation in each state.
MISSING = [0, 2, 1, 0]
#: Everything that can happen up to and with one turn: the state before it and the edits.
MOVES = [(state, "I" * inserts + edit) for state in range(4) for inserts in range(3) for edit in "DKR"]
NO_MOVE = len(MOVES)
IN_MEMORY = 1 << 24
BATCH = 2000


@cache
def moves(initial: str, fault: str) -> list[tuple[int, int, int, str, int]]:
    """(state before, state after, cost, edits, place in MOVES) for a turn, the best for each two states."""
    best = {}
    for number, (before, edits) in enumerate(MOVES):
        state, cost = before, INSERT * (len(edits) - 1)
        for _ in edits[1:]:
            state = FOLLOWS[state][NEEDED[state][0]]
        if edits[-1] == "D":
            cost += DELETE
        elif fault in ("blank", "duplicate") or (edits[-1] == "K" and initial not in FOLLOWS[state]):
            continue
        else:
            cost += (RENAME if edits[-1] == "R" else 0) + (TRUNCATED if fault == "truncated" else 0)
            state = FOLLOWS[state][initial if edits[-1] == "K" else NEEDED[state][0]]
        found = (cost, edits, number)
        best[before, state] = min(best.get((before, state), found), found)
    return [(before, after, cost, edits, number) for (before, after), (cost, edits, number) in best.items()]


def applied(state: int, edits: str, role: str, text: str) -> tuple[int, list[tuple[str, str, str]]]:
    """The state after these edits, and the turns they leave: edit, role, text."""
    turns = []
    for edit in edits:
        if edit == "D":
            continue
        turn = (edit, role, text) if edit == "K" else (edit, NEEDED[state], text if edit == "R" else "")
        turns.append(turn)
        state = FOLLOWS[state][turn[1][:1]]
    return state, turns


class Repair:
    """The cheapest edits of one conversation, whose turns come in order.

    ``paths`` has for each reachable state its cost, its rank by the letters of the edits so
    far, and the hash of the turns they leave. All edits so far end with the same turn, so none
    is the beginning of another and the rank settles every later comparison.
    """

    def __init__(self, keep_turns: bool):
        self.paths = {0: (0, 0, hashlib.sha256())}
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
        self.turns = self.distinct = 0
        self.first = self.last = self.initial = None
        self.back = SpooledTemporaryFile(IN_MEMORY)
        self.kept = SpooledTemporaryFile(IN_MEMORY) if keep_turns else None

    def add(self, turn: str | None, role: str, text: str, copy: int) -> None:
        ending = text.rstrip(BLANK)[-1:]
        fault = "blank" if not ending else "duplicate" if copy > 1 else "truncated" if ending not in ".!?" else ""
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.turns and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        if turn is not None and int(turn) != self.last:
            self.last, self.distinct = int(turn), self.distinct + 1
            self.first = self.last if self.first is None else self.first
        self.turns += 1
        if self.kept:
            pickle.dump((turn, role, text), self.kept)

        best = {}
        for before, after, cost, edits, number in moves(initial, fault):
            if before in self.paths:
                spent, rank, _ = self.paths[before]
                found = (spent + cost, rank, edits, before, number)
                best[after] = min(best.get(after, found), found)
        ranks = {after: i for i, after in enumerate(sorted(best, key=lambda state: best[state][1:3]))}
        paths, links = {}, bytearray([NO_MOVE] * 4)
        for after, (cost, _, edits, before, number) in best.items():
            digest = self.paths[before][2]
            left = applied(before, edits, role, text)[1]
            if left:
                digest = digest.copy()
                digest.update(written(left, before != 0))
            paths[after], links[after] = (cost, ranks[after], digest), number
        self.paths = paths
        self.back.write(links)

    def finish(self) -> tuple[int, str, str]:
        """Cost, edits and the hash of the repaired conversation."""
        cost, _, state = min((cost + INSERT * MISSING[state], rank, state) for state, (cost, rank, _) in self.paths.items())
        digest, ending = self.paths[state][2], "I" * MISSING[state]
        digest.update(written(applied(state, ending, "", "")[1], state != 0))
        parts, size = [ending], 1 << 16
        for end in range(self.turns, 0, -size):
            start = max(0, end - size)
            self.back.seek(4 * start)
            links, letters = self.back.read(4 * (end - start)), []
            for at in range(end - start - 1, -1, -1):
                state, edits = MOVES[links[4 * at + state]]
                letters.append(edits)
            parts.append("".join(reversed(letters)))
        return cost, "".join(reversed(parts)), digest.hexdigest()

    def repaired(self, audit: str) -> Iterator[tuple]:
        """Turn, edit, role and text of each turn that is left, read back in order."""
        self.kept.seek(0)
        state = start = 0
        for at, edit in enumerate(audit):
            if edit == "I" and at + 1 < len(audit):
                continue
            turn, role, text = pickle.load(self.kept) if edit != "I" else (None, "", "")
            state, left = applied(state, audit[start:at + 1], role, text)
            yield from ((None if edit == "I" else turn, edit, role, text) for edit, role, text in left)
            start = at + 1


def written(turns: list[tuple[str, str, str]], goes_on: bool) -> bytes:
    """Turns as lines of role and text; ``goes_on`` if some stand before them."""
    text = "\n".join(f"{role}:{text}" for _, role, text in turns)
    return (f"\n{text}" if goes_on and turns else text).encode("utf-8", "surrogatepass")


def _conversations(frames: Iterator[pd.DataFrame], keep_turns: bool) -> Iterator[tuple[str | None, Repair]]:
    """Each conversation of a sorted partition once all its turns are in, across batches."""
    held = None
    for frame in frames:
        for conversation, turn, role, text, copy in zip(*(frame[c] for c in ("conv_id", "turn", "role", "text", "copy"))):
            if held is None or conversation != held[0]:
                if held:
                    yield held
                held = (conversation, Repair(keep_turns))
            held[1].add(turn, role, text, copy)
    if held:
        yield held


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for conversation, repair in _conversations(frames, False):
        cost, audit, digest = repair.finish()
        gaps = repair.last - repair.first + 1 - repair.distinct if repair.distinct else 0
        rows.append((conversation, gaps, *repair.counts.values(), cost, audit, digest))
        if len(rows) == BATCH:
            yield pd.DataFrame(rows)
            rows = []
    if rows:
        yield pd.DataFrame(rows)


def _turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for conversation, repair in _conversations(frames, True):
        for place, turn in enumerate(repair.repaired(repair.finish()[1])):
            rows.append((conversation, place, *turn))
            if len(rows) == BATCH:
                yield pd.DataFrame(rows)
                rows = []
    if rows:
        yield pd.DataFrame(rows)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns dealt by conversation and sorted, with the number of each among equal ones.

    One shuffle serves the search for repeats and the streaming pass. Both sorts spill.
    """
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    dealt = conversations.select("conv_id", "turn", *text).repartition("conv_id")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = dealt.withColumn("copy", F.row_number().over(equal))
    ordered = numbered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
    return ordered.select(*[F.col(c).cast("string").alias(c) for c in ("conv_id", "turn")], "role", "text", "copy")


def summarize(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a hash of the result.

    ``conversations`` has conv_id, turn (a whole number), role and text. gaps: numbers missing
    between the first and last turn; blank, duplicate, truncated: turns by their first fault;
    illegal: neighbours whose roles may not follow each other; cost; audit: K, R, D or I for each
    edit, the least text among equally cheap ones; repaired_sha256: of the lines ``role:text``.
    """
    rows = _in_order(conversations).mapInPandas(_summaries, (
        "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string"))
    return rows.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def repair(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), turn, edit, role, text.

    turn is null for an inserted turn. A conversation of which nothing is left has no rows.
    """
    rows = _in_order(conversations).mapInPandas(
        _turns, "conv_id string, place long, turn string, edit string, role string, text string")
    return rows.withColumns({c: F.col(c).cast(conversations.schema[c].dataType) for c in ("conv_id", "turn")})

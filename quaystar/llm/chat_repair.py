"""Repairing the turn structure of damaged conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaystar.llm.common import text_of
from quaystar.llm.encoding import slices

SPACES = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# A sound conversation is empty, or an optional system turn and then pairs of user and assistant.
# States by the last turn written: none, system, user, assistant. From each, one of user and assistant may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
# What it costs to end a conversation in each state, where a pair may still have to be filled up.
AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)

EDITED = ("conv_id long, place long, edit string, role string, text string, turn long, found_role string, fault string")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=65536)
def step(after: tuple[int, ...], fault: str | None, initial: str) -> tuple[tuple[int, ...], int, int]:
    """(costs, least, choices) of a turn, from the costs of what follows it, per state before it.

    ``costs`` are above ``least``, so few different ones occur and the results can be kept. ``choices`` has
    two bits for each state: the edit to begin with. Of equally cheap ones, the one whose letter sorts
    first wins; since an edit fixes the next state, that gives the edits that sort first as text.
    """
    best = []
    for state in range(4):
        options = [(COST[DELETE] + after[state], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            following = FOLLOWING[state]
            options.append((COST[REROLE] + extra + after[following], REROLE))
            if initial == NAMES[following][0]:
                options.append((extra + after[following], KEEP))
            elif initial == "s" and state == START:
                options.append((extra + after[SYSTEM], KEEP))
        best.append(min(options))
    for _ in range(3):
        best = [min(best[state], (COST[INSERT] + best[FOLLOWING[state]][0], INSERT)) for state in range(4)]
    least = min(cost for cost, _ in best)
    choices = sum(edit << 2 * state for state, (_, edit) in enumerate(best))
    return tuple(cost - least for cost, _ in best), least, choices


class ByteStack:
    """A stack of bytes that keeps its top in memory and the rest in a temporary file of the task."""

    def __init__(self, block: int = 1 << 22) -> None:
        self.block, self.top, self.file, self.stored = block, bytearray(), None, 0

    def push(self, value: int) -> None:
        if len(self.top) == self.block:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(self.stored)
            self.file.write(self.top)
            self.stored += self.block
            self.top = bytearray()
        self.top.append(value)

    def pop(self) -> int:
        if not self.top:
            self.stored -= self.block
            self.file.seek(self.stored)
            self.top = bytearray(self.file.read(self.block))
        return self.top.pop()

    def close(self) -> None:
        if self.file:
            self.file.close()


def edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns of conversations that come twice each: from the last turn on without texts, then from the first on.

    The first pass finds the cheapest way to go on from each state and keeps one byte for each turn; the second
    follows those bytes. Costs and state go from batch to batch, so memory doesn't depend on a conversation's length.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
                        ("turn", pa.int64()), ("found_role", pa.string()), ("fault", pa.string())])
    current, known, written, state, after, choices = None, False, 0, START, AT_END, ByteStack()
    out: list[tuple] = []

    def insert() -> None:
        nonlocal state, written
        state, written = FOLLOWING[state], written + 1
        out.append((current, written, LETTERS[INSERT], NAMES[state], "", None, None, None))

    def end() -> None:
        while known and AT_END[state]:
            insert()

    for batch in batches:
        for first, _ in slices(batch.column("text")):
            rows = batch.slice(first, len(_))
            for conv_id, place, turn, role, text, fault in zip(*(rows.column(c).to_pylist() for c in (
                    "conv_id", "place", "turn", "role", "text", "fault"))):
                if not known or conv_id != current:
                    end()
                    current, known, written, state, after = conv_id, True, 0, START, AT_END
                if place < 0:
                    after, _least, chosen = step(after, fault, role)
                    choices.push(chosen)
                    continue
                chosen = choices.pop()
                while (edit := chosen >> 2 * state & 3) == INSERT:
                    insert()
                written += 1
                new_role = role
                if edit == REROLE:
                    new_role = NAMES[FOLLOWING[state]]
                if edit != DELETE:
                    state = SYSTEM if state == START and edit == KEEP and role[0] == "s" else FOLLOWING[state]
                out.append((conv_id, written, LETTERS[edit], new_role, text, turn, role, fault))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                out = []
    end()
    choices.close()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Every turn with the edit that the cheapest repair of its conversation makes, and the turns it inserts.

    Columns: conv_id, place (1, 2, ... in the edited conversation), edit (Keep, Rerole, Delete or Insert by its first letter), role
    and text after the edit, turn, found_role (before the edit) and fault. Without the deleted turns, roles are an
    optional system turn followed by pairs of user and assistant, or nothing. A turn's fault is blank (no
    word), duplicate (role and text came before) or truncated (no end of a sentence at its end). Blank turns and duplicates
    are always deleted. Keeping costs 0, a new role 1, a deletion 2, an insertion 5, and a truncated turn that stays 5.

    Turns are dealt out by conversation and sorted, and one task goes through each conversation in
    bounded memory, however long it is. Rows come in order within their partition.

    ``messages`` needs conv_id, turn, role and text; others are ignored. Null roles and texts are empty and fit no place
    as they are; turns without a number come first; turns with equal numbers stand in the order of role and text. An empty
    table gives an empty result.
    """
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           text_of("role").alias("role"), text_of("text").alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    rows = rows.withColumn("seen", seen)
    fault = (F.when(last == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED))
    rows = rows.withColumn("fault", fault)
    rows = rows.withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "seen")).cast("long"))
    nothing = F.lit(None).cast("string")
    twice = F.explode(F.array(
        F.struct((-F.col("at")).alias("place"), F.lit(None).cast("long").alias("turn"), F.substring("role", 1, 1).alias("role"), nothing.alias("text")),
        F.struct(F.col("at").alias("place"), "turn", "role", "text")))
    rows = rows.select("conv_id", "fault", twice.alias("row")).select("conv_id", "fault", "row.*")
    return rows.sortWithinPartitions("conv_id", "place").mapInArrow(edit_turns, EDITED)


def report_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edited turns in order."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split(" ") for c in REPORT.split(", "))])
    current = None
    out: list[tuple] = []

    def start(conv_id: int | None) -> None:
        nonlocal current, faults, turns, first_turn, last_turn, illegal, before, cost, audit, digest, kept
        current, faults, turns, first_turn, last_turn = (conv_id,), {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, None, None
        illegal, before, cost, audit, digest, kept = 0, None, 0, bytearray(), hashlib.sha256(), False

    def end() -> None:
        gaps = 0 if last_turn is None else last_turn - first_turn + 1 - turns
        out.append((*current, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()))

    faults = turns = first_turn = last_turn = illegal = before = cost = audit = digest = kept = None
    for batch in batches:
        for first, part in slices(batch.column("text")):
            rows = batch.slice(first, len(part))
            for conv_id, edit, role, text, turn, found_role, fault in zip(*(rows.column(c).to_pylist() for c in (
                    "conv_id", "edit", "role", "text", "turn", "found_role", "fault"))):
                if current != (conv_id,):
                    if current:
                        end()
                    start(conv_id)
                audit += edit.encode()
                cost += COST[LETTERS.index(edit)]
                if edit != "D":
                    cost += TRUNCATED_COST * (fault == TRUNCATED)
                    digest.update((("\n" if kept else "") + f"{role}:{text}").encode())
                    kept = True
                if edit == "I":
                    continue
                if fault:
                    faults[fault] += 1
                if turn is not None and turn != last_turn:
                    first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
                illegal += before is not None and before + found_role[:1] not in ("su", "ua", "au")
                before = found_role[:1]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out = []
    if current:
        end()
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the cost and letters of its repair, and a digest of what it says afterwards.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated (turns by
    fault); illegal (neighbours that may not follow each other); cost; audit (the edits' letters in order); repaired_sha256
    (over ``role:text`` of the repaired turns, one a line). ``conversations`` may list by conv_id all conversations
    there are; those without messages then get a row too. For the rest see ``repair_conversations``.
    """
    report = repair_conversations(messages).mapInArrow(report_edits, REPORT)
    if conversations is None:
        return report
    listed = conversations.select(F.col("conv_id").cast("long").alias("_listed")).distinct()
    filled = listed.join(report, F.col("_listed").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"string": F.lit(""), "bigint": F.lit(0)}
    return filled.select(F.col("_listed").alias("conv_id"), *[F.coalesce(F.col(name), nothing[kind]).alias(name) for name, kind in report.dtypes[1:-1]],
                         F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))

"""Repair the turn structure of damaged conversations with the fewest, least costly edits.

A sound conversation is an optional system turn followed by pairs of user and assistant turns.
Blank and repeated turns must go. Every other turn may be kept, given another role or deleted,
and empty turns may be put in anywhere.

The states of a repair form a lattice: turns read so far, and role of the last turn written. Two
Dijkstra searches run on it, one from the start and one back from the accepted ends, until no
path as cheap as the best one can be missing. Among all cheapest repairs the one with the
ASCII-least audit (the edits' initials) is read off the two halves.

Spark deals the turns out by conversation, in order. A task holds one conversation's structure
at a time, some bytes a turn, and never its texts: these pass by in the order of the turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Roles that may follow a state; the state is the last role written, "" at the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
BEFORE = {last: [state for state in NEXT if last in NEXT[state]] for last in NEXT}
ENDS = ("", "a")
BLANK, REPEATED, TRUNCATED = "blank", "duplicate", "truncated"

SPACE = " \t\n\v\f\r"
_PLAN = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, "
         "cost long, audit string")
_REPAIRED = "conv string, position long, edit string, turn long, role string, text string"
#: Order of the turns of one conversation; null turn numbers come first.
_ORDER = ["conv", "header", "turn", "role", "digest"]

Turn = tuple[str, str]  # role initial, fault
Node = tuple[int, str]  # turns read, state


def _edits(turns: list[Turn], node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits that leave ``node``: initial, cost and next node. Only a user or assistant turn is made."""
    i, state = node
    made = NEXT[state][-1]
    yield "I", INSERT, (i, made)
    if i < len(turns):
        role, fault = turns[i]
        yield "D", DELETE, (i + 1, state)
        if fault not in (BLANK, REPEATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            yield "R", RELABEL + extra, (i + 1, made)
            if role and role in NEXT[state]:
                yield "K", extra, (i + 1, role)


def _arrivals(turns: list[Turn], node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits that reach ``node``: initial, cost and node before."""
    i, state = node
    makers = BEFORE[state] if state in ROLES else ()
    for before in makers:
        yield "I", INSERT, (i, before)
    if i:
        role, fault = turns[i - 1]
        yield "D", DELETE, (i - 1, state)
        if fault not in (BLANK, REPEATED):
            extra = CUT_OFF if fault == TRUNCATED else 0
            for before in makers:
                yield "R", RELABEL + extra, (i - 1, before)
            if role == state:
                for before in BEFORE[state]:
                    yield "K", extra, (i - 1, before)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of ``turns``; of equal costs, the ASCII-least audit.

    The audit fixes the repair, as each state lets only one role be put in or given anew.
    """
    ahead, back = {(0, ""): 0}, {(len(turns), state): 0 for state in ENDS}
    heaps = [[(0, node) for node in side] for side in (ahead, back)]
    best = float("inf") if turns else 0
    # Past this sum, every cheapest path has an edge whose ends are known, one to each side.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        forward = heaps[0][0][0] <= heaps[1][0][0]
        heap, known, other = (heaps[0], ahead, back) if forward else (heaps[1], back, ahead)
        cost, node = heappop(heap)
        if cost > known[node]:
            continue
        for _, price, near in (_edits if forward else _arrivals)(turns, node):
            total = cost + price
            if total < known.get(near, total + 1):
                known[near] = total
                heappush(heap, (total, near))
                if near in other:
                    best = min(best, total + other[near])
    return best, _least_audit(turns, best, ahead, back)


def _least_audit(turns: list[Turn], best: int, ahead: dict[Node, int], back: dict[Node, int]) -> str:
    """Mark what leads from the start to a crossing of the halves, then take the least edits."""
    far = best + 1
    todo = [node for node, cost in ahead.items() if cost + back.get(node, far) == best or any(
        cost + price + back.get(near, far) == best for _, price, near in _edits(turns, node))]
    marked = set(todo)
    while todo:
        node = todo.pop()
        for _, price, before in _arrivals(turns, node):
            if before not in marked and ahead.get(before, far) + price == ahead[node]:
                marked.add(before)
                todo.append(before)
    node, spent, audit = (0, ""), 0, []
    while spent < best or node[0] < len(turns) or node[1] not in ENDS:
        edit, spent, node = min(
            (edit, spent + price, near) for edit, price, near in _edits(turns, node)
            if spent + price + back.get(near, far) == best
            or near in marked and ahead[near] == spent + price)
        audit.append(edit)
    return "".join(audit)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One repair plan for each run of rows of one conversation."""
    conv, turns, seen, numbers, illegal = None, [], set(), [None, None, 0], 0

    def plan() -> dict:
        cost, audit = cheapest_edits(turns)
        faults = [fault for _, fault in turns]
        least, most, distinct = numbers
        return {"conv": conv[0], "gaps": most - least + 1 - distinct if distinct else 0,
                "blank": faults.count(BLANK), "duplicate": faults.count(REPEATED),
                "truncated": faults.count(TRUNCATED), "illegal": illegal, "cost": cost, "audit": audit}

    for batch in batches:
        out = []
        for name, turn, initial, fault, digest in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != (name,):
                if conv:
                    out.append(plan())
                conv, turns, seen, numbers, illegal = (name,), [], set(), [None, None, 0], 0
            if turn is not None and turn != numbers[1]:
                numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            if turns and turns[-1][0] + initial not in ("su", "ua", "au"):
                illegal += 1
            if fault != BLANK and digest in seen:
                fault = REPEATED
            seen.add(digest)
            turns.append((initial, fault))
        yield _batch(out, _PLAN)
    if conv:
        yield _batch([plan()], _PLAN)


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds[t]) for n, t in fields]))


def _turns(conversations: DataFrame, *more: Column) -> DataFrame:
    """Turns with conv (conv_id as text), a digest of role and text, and an order after headers."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    return conversations.select(
        F.col("conv_id").cast("string").alias("conv"), F.lit(1).alias("header"),
        F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"), *more)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    Turns are taken by ``turn``, nulls first; equal numbers by role, then by a digest of the text.
    A turn's first fault counts: blank, duplicate (role and text as an earlier turn's) or truncated
    (no ``.``, ``!`` or ``?`` at its end). ``gaps`` are the numbers missing between the least and
    the greatest turn, ``illegal`` the neighbours whose roles don't follow each other. ``audit`` has
    one letter for each edit: K keep, R new role, D delete, I insert. Null roles and texts are
    empty. Rows without a conv_id are one conversation. An empty table has no plans; other columns
    are not read.
    """
    end = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), -1, 1)
    fault = F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise("")
    marks = _turns(conversations, fault.alias("fault")).repartition("conv").sortWithinPartitions(*_ORDER)
    plans = marks.select("conv", "turn", F.substring("role", 1, 1), "fault", "digest").mapInArrow(_plans, _PLAN)
    kind = conversations.schema["conv_id"].dataType
    return plans.select(F.col("conv").cast(kind).alias("conv_id"), *plans.columns[1:])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's audit, which comes ahead of its turns."""
    conv, audit, at, state, position = None, "", 0, "", 0

    def made(edit: str, turn: int | None, role: str | None, text: str) -> dict:
        nonlocal state, position
        role = role or ROLES[NEXT[state][-1]]
        state, position = role[0], position + 1
        return {"conv": conv, "position": position, "edit": edit, "turn": turn, "role": role, "text": text}

    for batch in batches:
        out = []
        for name, header, turn, role, text, plan in zip(*(c.to_pylist() for c in batch.columns)):
            if header == 0:
                conv, audit, at, state, position = name, plan, 0, "", 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    out.append(made(edit, turn, role if edit == "K" else None, text))
            while audit[at:at + 1] == "I":
                out.append(made("I", None, None, ""))
                at += 1
        yield _batch(out, _REPAIRED)


def repair_conversations(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position (from 1), edit, turn, role, text.

    ``plans`` are the stored ``repair_plans`` of the same table. A turn that was put in has no
    ``turn`` and an empty text. The turns of a conversation come in order, in one partition. A
    conversation whose turns were all deleted has none.
    """
    turns = _turns(conversations, F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("string").alias("audit"))
    headers = plans.select(F.col("conv_id").cast("string").alias("conv"), F.lit(0).alias("header"), "audit")
    ordered = turns.unionByName(headers, allowMissingColumns=True).repartition("conv").sortWithinPartitions(*_ORDER)
    repaired = ordered.select("conv", "header", "turn", "role", "text", "audit").mapInArrow(_apply, _REPAIRED)
    kind = conversations.schema["conv_id"].dataType
    return repaired.select(F.col("conv").cast(kind).alias("conv_id"), *repaired.columns[1:])

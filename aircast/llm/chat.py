"""Repair the turn order of conversations at the least cost and render them.

A legal conversation may open with a system turn; then user and assistant
take turns.  Dynamic programming over that automaton decides for every turn
whether to keep it, relabel it, merge it into the turn before it, or insert an
empty turn ahead of it.

Turns are sorted over the whole table, so a conversation of any length may span
several partitions.  Each partition first summarises its stretch of a
conversation as the least cost from every entry state to every exit state; the
summaries are chained, and each stretch is then repaired on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.storage import staged

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 6, 8, 1
FAR = 1 << 60
#: A control token, with the backslashes of texts that were escaped before.
CONTROL = re.compile(r"<\|(\\*)(?=im_(?:start|end)\|>)")
ESCAPED = re.compile(r"<\|\\(?=\\*im_(?:start|end)\|>)")
TURN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def _choices(role: int) -> list[tuple[int, int, int, int, str]]:
    """(state before, state after, cost, inserted role, action) of one turn; role 0 is unknown."""
    name = lambda new: 0 if new == role else RELABEL if role else NAME_UNKNOWN
    out = []
    for state in range(4):
        for new in NEXT[state]:
            out.append((state, new, name(new), START, "keep" if new == role else "relabel"))
            out += [(state, after, INSERT + name(after), new, "insert" if after == role else "insert and relabel") for after in NEXT[new]]
        if state:
            out.append((state, state, MERGE + name(state), START, "merge"))
    return out


CHOICES = [_choices(r) for r in range(4)]


def _role(name: str | None) -> int:
    name = (name or "").strip().lower()
    return ROLES.index(name) if name in ROLES else START


def costs(roles: list[int]) -> list[int]:
    """Least cost from each state to each state over a stretch of turns, as 16 numbers."""
    out = []
    for entry in range(4):
        best = [0 if s == entry else FAR for s in range(4)]
        for role in roles:
            new = [FAR] * 4
            for before, after, cost, _, _ in CHOICES[role]:
                new[after] = min(new[after], best[before] + cost)
            best = new
        out += best
    return out


def repair(roles: list[int], entry: int, leave: int) -> list[tuple[int, int, str]]:
    """(role, inserted role before it, action) of each turn on the cheapest way from ``entry`` to ``leave``."""
    best, steps = [0 if s == entry else FAR for s in range(4)], []
    for role in roles:
        new, how = [FAR] * 4, [None] * 4
        for choice in CHOICES[role]:
            if best[choice[0]] + choice[2] < new[choice[1]]:
                new[choice[1]], how[choice[1]] = best[choice[0]] + choice[2], choice
        best = new
        steps.append(how)
    out, state = [], leave
    for how in reversed(steps):
        before, after, _, inserted, action = how[state]
        out.append((after, inserted, action))
        state = before
    return out[::-1]


def _chain(matrices: list[list[int]]) -> list[int]:
    """States at the borders of the stretches of one conversation, from its start to its cheapest end."""
    best, steps = [0, FAR, FAR, FAR], []
    for m in matrices:
        ways = [min((best[a] + m[4 * a + b], a) for a in range(4)) for b in range(4)]
        best = [w[0] for w in ways]
        steps.append([w[1] for w in ways])
    states = [best.index(min(best))]
    for step in reversed(steps):
        states.append(step[states[-1]])
    return states[::-1]


def escaped(text: str) -> str:
    """A text in which no control token stands: each gets a backslash more, which ``spoken`` takes off again."""
    return CONTROL.sub(r"<|\\\1", text)


def spoken(rendered: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    return [(role, ESCAPED.sub("<|", text)) for role, text in TURN.findall(rendered)]


def _piece(text: str | None, role: int, inserted: int, action: str, first: bool, last: bool) -> str:
    """What a turn adds to the rendered conversation; a turn is closed where the next one opens."""
    close, opening = "<|im_end|>\n", lambda r: f"<|im_start|>{ROLES[r]}\n"
    head = "\n" if action == "merge" else ("" if first else close) + (opening(inserted) + close if inserted else "") + opening(role)
    return head + escaped(text or "") + (close if last else "")


def repaired(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: its place in the repaired conversation and its part of the rendered text.

    ``position`` orders the rows of a conversation (by turn, nulls last, then
    role and text); ``role`` is the repaired role, ``action`` what was done and
    ``inserted`` the role of an empty turn put before it.  The ``rendered``
    parts of a conversation, joined in order, are the whole conversation, which
    ``spoken`` takes apart again; control tokens inside texts are escaped.
    Null or unknown roles are named at little cost, a null text is empty,
    repeated rows are merged like other turns of one speaker, and rows without
    a conversation id form one conversation.  Other columns are dropped.
    """
    order = [F.col("conv").asc_nulls_first(), F.col("turn").asc_nulls_last(), F.col("said").asc_nulls_first(), F.xxhash64("text"), F.col("copy")]
    rows = turns.select(turns[id_col].alias("conv"), turns[turn_col].cast("long").alias("turn"), turns[role_col].alias("said"),
                        turns[text_col].alias("text")).withColumn("copy", F.monotonically_increasing_id())
    kind = rows.schema["conv"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([(part << 40) + k for k in range(at, at + len(batch))], pa.int64())], [*batch.schema.names, "position"])
            at += len(batch)

    ordered = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").mapInArrow(
        number, f"conv {kind}, turn long, said string, text string, position long"), "ordered-turns")

    # Stretches of at most 4096 turns, cut at fixed places of a partition.
    stretch = F.shiftright("position", 12).alias("stretch")
    roles = ordered.select("conv", stretch, "position", "said").groupBy("conv", "stretch").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "said"))), lambda t: t["said"]).alias("said"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [costs([_role(r) for r in said]) for said in batch.column("said").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("stretch"), pa.array(matrices, pa.list_(pa.int64()))],
                                             ["conv", "stretch", "costs"])

    summaries = roles.mapInArrow(summarise, f"conv {kind}, stretch long, costs array<long>")
    chains = summaries.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("stretch", "costs"))).alias("parts"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, parts in zip(batch.column("conv").to_pylist(), batch.column("parts").to_pylist()):
                states = _chain([p["costs"] for p in parts])
                out += [(conv, p["stretch"], a, b, k == 0, k == len(parts) - 1) for k, (p, a, b) in enumerate(zip(parts, states, states[1:]))]
            if not out:
                continue
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.column("conv").type), *map(pa.array, columns[1:])],
                                             ["conv", "stretch", "entry", "leave", "first", "last"])

    borders = staged(chains.mapInArrow(chain, f"conv {kind}, stretch long, entry long, leave long, first boolean, last boolean"), "stretch-borders")
    pieces = ordered.withColumn("stretch", stretch).alias("t").join(
        borders.alias("b"), F.col("t.conv").eqNullSafe(F.col("b.conv")) & (F.col("t.stretch") == F.col("b.stretch"))).select(
            "t.*", "entry", "leave", "first", "last")

    def render(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["position"])
        done = repair([_role(r["said"]) for r in rows], rows[0]["entry"], rows[0]["leave"])
        text = [_piece(r["text"], role, inserted, action, r["first"] and k == 0, r["last"] and k == len(rows) - 1)
                for k, (r, (role, inserted, action)) in enumerate(zip(rows, done))]
        return pa.table({"conv": pa.array([r["conv"] for r in rows], table["conv"].type), "position": [r["position"] for r in rows],
                         "turn": pa.array([r["turn"] for r in rows], pa.int64()), "role": [ROLES[d[0]] for d in done],
                         "action": [d[2] for d in done], "inserted": pa.array([ROLES[d[1]] or None for d in done], pa.string()), "rendered": text})

    return pieces.groupBy("conv", "stretch").applyInArrow(
        render, f"conv {kind}, position long, turn long, role string, action string, inserted string, rendered string").withColumnRenamed("conv", id_col)

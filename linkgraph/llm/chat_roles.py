"""Repair the roles of conversations at the least cost and render them as chat text.

A legal conversation may open with a system message and then alternates between
user and assistant, user first. Each turn is kept, relabelled, merged into the
message before it, or preceded by an empty message; a shortest path through the
states "role of the last message" picks the cheapest mix.

The cost of a run of turns is a small matrix from the state before to the state
after it, and such matrices can be chained. Long conversations are therefore
solved in blocks: first a matrix per block, then the states between blocks, then
every block on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.tables import saved

ROLES = ("system", "user", "assistant")
OTHER_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
# Turn numbers solved together.
BLOCK_TURNS = 4096
# Rows handed back to Spark at once.
FRAME_ROWS = 5000
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
NEVER = 1e18
START = 3  # state before the first message; the other states are indexes of ROLES

# Empty messages needed before the next one, by state and next role; None: not legal at all.
_INSERTED = {
    (START, 0): (), (START, 1): (), (START, 2): (1,),
    (0, 0): None, (0, 1): (), (0, 2): (1,),
    (1, 0): None, (1, 1): (2,), (1, 2): (),
    (2, 0): None, (2, 1): (), (2, 2): (1,),
}


def _step(state: int, role: int) -> tuple[float, str]:
    """Cheapest way to add a turn of that role, and its name."""
    inserted = _INSERTED[state, role]
    ways = [] if inserted is None else [(INSERT * len(inserted), "insert" if inserted else "keep")]
    return min(ways + ([(MERGE, "merge")] if state == role else []), default=(NEVER, "never"))


_CONNECT = np.array([[_step(state, role)[0] for role in range(3)] for state in range(4)])
# Cost matrix of one turn by its own role; an unknown role may become any for little.
_TURN = {
    given: np.column_stack([_CONNECT + np.array([0 if given == r else NAME if given is None else RELABEL for r in range(3)]), np.full(4, NEVER)])
    for given in (0, 1, 2, None)
}


def _role(name: object) -> int | None:
    name = name.strip().lower() if isinstance(name, str) else None
    name = OTHER_NAMES.get(name, name)
    return ROLES.index(name) if name in ROLES else None


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cost matrix of two runs of turns in a row."""
    return (first[:, :, None] + second[None, :, :]).min(axis=1)


def _groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, list]]:
    """Runs of rows with equal keys from sorted batches, as lists of named tuples."""
    rows = (row for frame in frames for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False))
    for key, run in groupby(rows, lambda row: tuple(getattr(row, k) for k in keys)):
        yield key, run


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded length."""
    while part := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(part, columns=columns)


def best_roles(given: list[int | None], before: int, after: int | None) -> list[int]:
    """Roles of the cheapest legal continuation from one state to another (None: any)."""
    costs, choices = np.full(4, NEVER), []
    costs[before] = 0
    for role in given:
        table = costs[:, None] + _TURN[role]
        choices.append(table.argmin(axis=0))
        costs = table.min(axis=0)
    state = int(costs.argmin()) if after is None else after
    found = []
    for choice in reversed(choices):
        found.append(state)
        state = int(choice[state])
    return found[::-1]


def repair_conversations(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Give every turn its repaired role and its part of the rendered conversation.

    Returns one row per turn: the conversation, ``turn``, ``position`` (from 0
    without gaps), ``given_role``, ``role``, ``action`` (keep, insert or merge; a
    changed role shows in the two role columns) and ``rendered``. The parts of a
    conversation joined by position are its whole chat text, each message as
    ``<|im_start|>role``, a line end, its text and ``<|im_end|>``.

    Turns are ordered by number, nulls first, then by role and text. Rows that
    agree in all four columns are repeats of one delivery and count once. Null
    texts are empty, unknown roles take the one that fits, and rows without a
    conversation form one of their own. Other columns are left out.
    """
    rows = turns.select(
        F.col(conversation_column).alias("conversation"),
        F.col(turn_column).cast("long").alias("turn"),
        F.col(role_column).cast("string").alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    ).select(
        "*",
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).cast("long").alias("block"),
        F.xxhash64("text").alias("text_key"),
    )
    kind = rows.schema["conversation"].dataType.simpleString()
    key, order = ["conversation", "block"], ["turn", "role", "text_key"]

    def costs_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for (conversation, block), run in _groups(frames, key):
            total, count, last = None, 0, None
            for row in run:
                if row != last:
                    one = _TURN[_role(row.role)]
                    total, count, last = one if total is None else _then(total, one), count + 1, row
            yield conversation, block, total.ravel().tolist(), count

    def cost(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(costs_of(frames), [*key, "costs", "turns"])

    blocks = (
        rows.select(*key, *order).repartition(*key).sortWithinPartitions(*key, *order)
        .mapInPandas(cost, f"conversation {kind}, block long, costs array<double>, turns long")
    )

    def routes_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for (conversation,), run in _groups(frames, ["conversation"]):
            names, counts, choices, costs = [], [], [], np.full(4, NEVER)
            costs[START] = 0
            for row in run:
                table = costs[:, None] + np.asarray(row.costs).reshape(4, 4)
                choices.append(table.argmin(axis=0))
                costs = table.min(axis=0)
                names.append(row.block)
                counts.append(row.turns)
            after = [int(costs.argmin())]
            for choice in reversed(choices):
                after.append(int(choice[after[-1]]))
            states, first = after[::-1], 0
            for i, (block, count) in enumerate(zip(names, counts)):
                yield conversation, block, states[i], states[i + 1], first, i == len(names) - 1
                first += count

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _frames(routes_of(frames), [*key, "before", "after", "first", "ends"])

    routes = saved(
        blocks.repartition("conversation").sortWithinPartitions(*key)
        .mapInPandas(route, f"conversation {kind}, block long, before int, after int, first long, ends boolean"),
        "chat-routes",
    )

    def turns_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for (conversation, _), run in _groups(frames, key):
            plan, kept = next(run), []
            for row in run:
                if not kept or (row.turn, row.role, row.text) != (kept[-1].turn, kept[-1].role, kept[-1].text):
                    kept.append(row)
            # Columns with nulls arrive as floats.
            state, after, first = int(plan.before), int(plan.after), int(plan.first)
            for i, (row, role) in enumerate(zip(kept, best_roles([_role(row.role) for row in kept], state, after))):
                action = _step(state, role)[1]
                if action == "merge":
                    text = "\n" + row.text
                else:
                    heads = "".join(f"<|im_start|>{ROLES[r]}\n<|im_end|>\n" for r in _INSERTED[state, role])
                    text = ("" if state == START else "<|im_end|>\n") + heads + f"<|im_start|>{ROLES[role]}\n{row.text}"
                if plan.ends and i == len(kept) - 1:
                    text += "<|im_end|>\n"
                yield conversation, row.turn, first + i, row.role, ROLES[role], action, text
                state = role

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conversation", "turn", "position", "given_role", "role", "action", "rendered"]
        for frame in _frames(turns_of(frames), names):
            yield frame.astype({"turn": "Int64"})

    # A block's route comes first among its rows.
    joined = rows.withColumn("is_turn", F.lit(True)).unionByName(routes.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    return (
        joined.repartition(*key).sortWithinPartitions(*key, "is_turn", *order)
        .mapInPandas(render, f"conversation {kind}, turn long, position long, given_role string, role string, action string, rendered string")
        .withColumnRenamed("conversation", conversation_column)
    )

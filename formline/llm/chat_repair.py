"""Repair of chat transcripts at minimum cost, and their rendering.

A legal chat is an optional system turn, then user and assistant turns in alternation,
ending with the assistant.  Dynamic programming over that automaton chooses, for each
turn, whether it keeps its role, is relabelled, or is merged into the turn before, and
where empty turns are inserted.

Turns are put in order once and cut into blocks of equal size.  A conversation inside one
block is repaired there.  What a block does to a conversation that may cross its border is
summed up in a small table of costs between states, so conversations of any length are
repaired in parallel and at the same total cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.ordering import with_positions

ROLES = ["start", "system", "user", "assistant"]
NEXT = {"start": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"]}
MERGE, INSERT, RELABEL = 2, 3, 4
BLOCK_TURNS = 4096
INSIDE = -1  # in place of the last state of a conversation inside one block
_NEVER = 1 << 40


def _insertions() -> dict[tuple[str, str], list[str]]:
    """Fewest empty turns that make one role follow another."""
    paths: dict[tuple[str, str], list[str]] = {}
    for role in ROLES:
        frontier = [(after, []) for after in NEXT[role]]
        while frontier:
            after, between = frontier.pop(0)
            if (role, after) not in paths:
                paths[role, after] = between
                frontier += [(more, [*between, after]) for more in NEXT[after]]
    return paths


_BETWEEN = _insertions()
# Empty turns that end a conversation legally after each role.
_ENDING = {role: [] if role == "assistant" else [*_BETWEEN[role, "assistant"], "assistant"] for role in ROLES}
END_COSTS = np.array([_NEVER, *(INSERT * len(_ENDING[role]) for role in ROLES[1:])])


def _step(before: str, after: str, role: str | None) -> tuple[int, str]:
    """The cheapest way to have a turn of ``role`` become ``after`` behind ``before``."""
    if after == "start":
        return _NEVER, ""
    label = 0 if role in (after, None) else RELABEL
    inserted = _BETWEEN.get((before, after))
    fresh = _NEVER if inserted is None else label + INSERT * len(inserted)
    merged = label + MERGE if before == after else _NEVER
    if merged < fresh:
        return merged, "merge"
    return fresh, "keep" if not label else "relabel"


# Costs from each state to each, for a turn of every known role and for one without.
STEPS = {role: np.array([[_step(a, b, role)[0] for b in ROLES] for a in ROLES]) for role in (*ROLES[1:], None)}


def _known(role) -> str | None:
    role = role.strip().lower() if isinstance(role, str) else None
    return role if role in ROLES[1:] else None


def block_costs(roles: list) -> np.ndarray:
    """Least cost from each state before these turns to each state after them."""
    total = np.where(np.eye(len(ROLES), dtype=bool), 0, _NEVER)
    for role in roles:
        total = np.minimum((total[:, :, None] + STEPS[_known(role)][None]).min(axis=1), _NEVER)
    return total


def best_end(roles: list) -> int:
    """The state after these turns, if they are a whole conversation repaired at least cost."""
    costs = np.where(np.arange(len(ROLES)) == 0, 0, _NEVER)
    for role in roles:
        costs = np.minimum((costs[:, None] + STEPS[_known(role)]).min(axis=0), _NEVER)
    return int(np.argmin(costs + END_COSTS))


def best_states(roles: list, first: int, last: int) -> list[int]:
    """The state after each turn on a cheapest way from ``first`` to ``last``."""
    ahead = [np.where(np.arange(len(ROLES)) == last, 0, _NEVER)]
    for role in reversed(roles):
        ahead.append(np.minimum((STEPS[_known(role)] + ahead[-1]).min(axis=1), _NEVER))
    state, states = first, []
    for role, rest in zip(roles, reversed(ahead[:-1])):
        state = int(np.argmin(STEPS[_known(role)][state] + rest))
        states.append(state)
    return states


def _choose_borders(pieces: pd.DataFrame) -> pd.DataFrame:
    """States of one conversation before and after each of its blocks."""
    pieces = pieces.sort_values("block")
    costs = [np.array(c).reshape(len(ROLES), len(ROLES)) for c in pieces["costs"]]
    ahead = [END_COSTS]
    for cost in reversed(costs):
        ahead.append((cost + ahead[-1]).min(axis=1))
    state, states = 0, [0]
    for cost, rest in zip(costs, reversed(ahead[:-1])):
        state = int(np.argmin(cost[state] + rest))
        states.append(state)
    return pd.DataFrame({"block": pieces["block"].to_numpy(), "conv": pieces["conv"].to_numpy(),
                         "first": states[:-1], "last": states[1:],
                         "ends": [False] * (len(costs) - 1) + [True]})


def _render(role: str, text: str, fresh: bool) -> str:
    return f"<|{role}|>\n{text}\n" if fresh else f"{text}\n"


def _pieces(turns: pd.DataFrame) -> list[tuple[int, int]]:
    """Where the turns of each conversation start and end, in turns sorted by conversation."""
    conv = pd.factorize(turns["conv"], use_na_sentinel=False)[0]
    cuts = [0, *(np.flatnonzero(np.diff(conv)) + 1).tolist(), len(conv)]
    return list(zip(cuts, cuts[1:]))


def _repair(roles: list, texts: list, first: int, last: int, ends: bool) -> list[list]:
    """Repaired turns of one piece of a conversation inside a block."""
    out, state = [], first
    for role, text, after in zip(roles, texts, best_states(roles, first, last)):
        before, name = ROLES[state], ROLES[after]
        cost, action = _step(before, name, _known(role))
        inserted = [] if action == "merge" else _BETWEEN[before, name]
        empty = "".join(_render(r, "", True) for r in inserted)
        out.append([name, action, len(inserted), cost,
                    empty + _render(name, text if isinstance(text, str) else "", action != "merge")])
        state = after
    if ends:
        closing = _ENDING[ROLES[state]]
        out[-1][2] += len(closing)
        out[-1][3] += INSERT * len(closing)
        out[-1][4] += "".join(_render(r, "", True) for r in closing)
    return out


def repair_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Each turn with its repaired role, the ``action``, its ``cost`` and its ``rendered`` text.

    A conversation's ``rendered`` values, in order of its turns, make up its transcript;
    empty turns are rendered with the turn they precede, or at the end.  Turns without a
    known role take any role at no cost.  Null texts are empty.  Turns with equal numbers
    are ordered by role and text, missing numbers come first, and repeated turns all stay.
    Turns without a conversation form one together.
    """
    rows = turns.select(F.col(f"`{conv_col}`").cast("long").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
                        F.col(f"`{role_col}`").alias("role"), F.col(f"`{text_col}`").alias("text"))
    placed, _ = with_positions(rows, [F.col(c) for c in rows.columns], "pos")
    placed = placed.withColumn("block", F.expr(f"pos div {BLOCK_TURNS}"))

    def sum_up(key: tuple, piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("pos")
        roles, parts = piece["role"].tolist(), _pieces(piece)
        parts = [parts[0], *parts[1:][-1:]]  # only the first and the last can cross a border
        return pd.DataFrame({"block": key[0], "conv": piece["conv"].iloc[[a for a, _ in parts]].astype("Int64"),
                             "costs": [block_costs(roles[a:b]).ravel() for a, b in parts]})

    pieces = placed.select("block", "conv", "role", "pos").groupBy("block").applyInPandas(
        sum_up, "block bigint, conv bigint, costs array<bigint>")
    borders = pieces.groupBy("conv").applyInPandas(
        _choose_borders, "block bigint, conv bigint, first int, last int, ends boolean")
    borders = borders.select(F.col("block").alias("in_block"), F.col("conv").alias("of"), "first", "last", "ends")
    known = placed.join(
        borders, (F.col("in_block") == F.col("block")) & F.col("conv").eqNullSafe(F.col("of")), "left")
    known = known.fillna({"first": 0, "last": INSIDE, "ends": True})

    def repair(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("pos").reset_index(drop=True)
        roles, texts, first, last, ends = (piece[c].tolist() for c in ("role", "text", "first", "last", "ends"))
        fixed = [turn for a, b in _pieces(piece) for turn in _repair(
            roles[a:b], texts[a:b], first[a], best_end(roles[a:b]) if last[a] == INSIDE else last[a], ends[a])]
        columns = ["repaired_role", "action", "n_inserted", "cost", "rendered"]
        return pd.concat([piece[["conv", "turn", "role"]], pd.DataFrame(fixed, columns=columns)], axis=1)

    return known.drop("of", "in_block").groupBy("block").applyInPandas(
        repair, "conv bigint, turn bigint, role string, repaired_role string, action string, n_inserted int, "
                "cost bigint, rendered string").withColumnRenamed("conv", conv_col).withColumnRenamed("turn", turn_col)

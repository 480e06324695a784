"""Chat formatting with minimum-cost repair of turn order.

A legal conversation may open with a system turn and then alternates between user
and assistant, the user first. Real ones break this: turns are split, mislabelled or missing.
Dynamic programming over the automaton of legal turns finds the cheapest mix of three
repairs: merging a message into the turn before it, giving it another role, or inserting an
empty turn. The repaired sequence is then rendered.

Long conversations are cut into segments. What a segment costs from each state to each
other is a small matrix, and matrices combine by the same minimum, so a conversation's
best path is found over its segments first and inside all of them side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.scratch import stored

ROLES = ("system", "user", "assistant")
START = 3
#: Turns that may follow each state: system, user, assistant, start.
NEXT = {0: (1,), 1: (2,), 2: (1,), START: (0, 1)}
MERGE, RELABEL, INSERT = 1, 2, 3
_NEVER = 1 << 40


def _steps() -> dict[tuple[int, int], tuple[int, str, int | None]]:
    """Cost, repair and inserted role for moving from one state to a message's role."""
    steps = {}
    for state, after in NEXT.items():
        for role in range(3):
            if role in after:
                steps[state, role] = (0, "", None)
            elif role == state:
                steps[state, role] = (MERGE, "merge", None)
            else:
                between = [r for r in after if role in NEXT[r]]
                if between:
                    steps[state, role] = (INSERT, "insert", between[-1])
    return steps


STEPS = _steps()


def repair(roles: list[int | None], entry: int = START, leave: int | None = None) -> tuple[list[int], list[tuple[int, int]]]:
    """The cheapest way through ``roles`` from state ``entry``.

    Returns the cost of ending in each role, and the path ``(state before, role)`` to ``leave``, or to the
    cheapest end. Unknown roles (None) take any role for free. Ties go to the
    earlier of system, user, assistant.
    """
    cost = [_NEVER] * 4
    cost[entry] = 0
    back: list[list[int]] = []
    for role in roles:
        new, came = [_NEVER] * 4, [0] * 4
        for (state, to), (price, _, _) in STEPS.items():
            total = cost[state] + price + (0 if role is None or role == to else RELABEL)
            if total < new[to]:
                new[to], came[to] = total, state
        cost = new
        back.append(came)
    if not roles:
        return cost, []
    at = min(range(3), key=cost.__getitem__) if leave is None else leave
    path = []
    for came in reversed(back):
        path.append((came[at], at))
        at = came[at]
    return cost, path[::-1]


def _known(role: str | None) -> int | None:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else None


def _matrices(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each segment costs from every state to every role."""
    for part in parts:
        roles = [[_known(r) for r in row] for row in part["roles"]]
        costs = [[c for entry in range(4) for c in repair(r, entry)[0][:3]] for r in roles]
        yield pd.DataFrame({"conv": part["conv"], "segment": part["segment"], "costs": costs})


def _through(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state in which the best path enters and leaves each segment of a conversation."""
    for part in parts:
        out = []
        for conv, segments in zip(part["conv"], part["segments"]):
            total, back = [_NEVER] * 3 + [0], []
            for segment in segments:
                costs = segment["costs"]
                options = [min((total[s] + costs[3 * s + r], s) for s in range(4)) for r in range(3)]
                total = [o[0] for o in options] + [_NEVER]
                back.append([o[1] for o in options])
            at = min(range(3), key=total.__getitem__)
            for segment, came in zip(segments[::-1], back[::-1]):
                out.append((conv, segment["segment"], came[at], at))
                at = came[at]
        yield pd.DataFrame(out, columns=["conv", "segment", "entry", "leave"])


def _render(opening: str, closing: str):
    """Rendered text of each segment, and how often each repair was made."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for conv, number, messages, entry, leave in zip(*(part[c] for c in ("conv", "segment", "messages", "entry", "leave"))):
                roles = [_known(m["role"]) for m in messages]
                _, path = repair(roles, int(entry), int(leave))
                text, made = [], {"merge": 0, "insert": 0, "relabel": 0}
                for message, role, (state, to) in zip(messages, roles, path):
                    _, kind, missing = STEPS[state, to]
                    made["relabel"] += role is not None and role != to
                    if kind:
                        made[kind] += 1
                    if kind == "merge":
                        text.append("\n")
                    else:
                        text.append(closing if state != START else "")
                        if missing is not None:
                            text.append(opening.format(role=ROLES[missing]) + closing)
                        text.append(opening.format(role=ROLES[to]))
                    text.append(message["text"] or "")
                turns = len(messages) - made["merge"] + made["insert"]
                rows.append((conv, number, "".join(text), turns, made["merge"], made["relabel"], made["insert"]))
            yield pd.DataFrame(rows, columns=["conv", "segment", "text", "turns", "merged", "relabelled", "inserted"])

    return run


def format_chats(
    conversations: DataFrame,
    opening: str = "<|{role}|>\n",
    closing: str = "\n<|end|>\n",
    segment_turns: int = 1024,
) -> DataFrame:
    """Repair and render every conversation of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation: ``conv_id``, ``rendered``, ``n_turns`` after repair,
    and how many messages were ``merged`` and ``relabelled`` and turns ``inserted``. Messages are taken in
    order of ``turn`` (null last), equal turns by role and text. A null or unknown role fits anywhere; a
    null text is empty. Rows that repeat in every column are kept. Messages without a ``conv_id`` form
    one conversation. Merged messages are joined by a line end. Texts are not escaped.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**62))
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv"),
        F.floor(turn / segment_turns).cast("long").alias("segment"),
        F.struct(turn.alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).alias("m"),
    )
    segments = rows.groupBy("conv", "segment").agg(F.sort_array(F.collect_list("m")).alias("messages"))
    segments = stored(segments, "chat-segments")
    costs = segments.select("conv", "segment", F.col("messages.role").alias("roles")).mapInPandas(
        _matrices, "conv long, segment long, costs array<long>"
    )
    plan = costs.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("segment", "costs"))).alias("segments"))
    plan = plan.mapInPandas(_through, "conv long, segment long, entry int, leave int")
    plan = plan.select(F.col("conv").alias("p_conv"), F.col("segment").alias("p_segment"), "entry", "leave")
    planned = segments.join(plan, F.col("conv").eqNullSafe(F.col("p_conv")) & (F.col("segment") == F.col("p_segment")))
    made = ("turns", "merged", "relabelled", "inserted")
    rendered = planned.select("conv", "segment", "messages", "entry", "leave").mapInPandas(
        _render(opening, closing), "conv long, segment long, text string, " + ", ".join(f"{c} long" for c in made)
    )
    whole = rendered.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("segment", "text"))).alias("parts"), *(F.sum(c).alias(c) for c in made)
    )
    text = F.concat(F.array_join("parts.text", ""), F.lit(closing))
    return whole.select(F.col("conv").alias("conv_id"), text.alias("rendered"), F.col("turns").alias("n_turns"), *made[1:])

"""Turn repair against every possible sequence of repairs, and whole rendered chats."""

from __future__ import annotations

import itertools

import pytest

from headwise.llm import chat
from headwise.sources.tables import load_table

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(roles: tuple) -> int:
    """Try every role for every message: the price of relabelling, merging and inserting."""
    best = 10**9
    for tried in itertools.product(range(3), repeat=len(roles)):
        cost, state = sum(r is not None and r != t for r, t in zip(roles, tried)) * chat.RELABEL, chat.START
        for to in tried:
            if (state, to) not in chat.STEPS:
                break
            cost += chat.STEPS[state, to][0]
            state = to
        else:
            best = min(best, cost)
    return best


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_repair_is_cheapest(length):
    for roles in itertools.product([0, 1, 2, None], repeat=length):
        assert min(chat.repair(list(roles))[0][:3]) == cheapest(roles)


def turns(rendered: str) -> list[str]:
    return [part.split("|>")[0] for part in rendered.split("<|")[1:] if not part.startswith("end")]


def test_rendered_chats_alternate(spark):
    # Made-up chats with broken turn order.
    rows = [
        (1, 0, "system", "s"), (1, 1, "user", "hi"), (1, 2, "assistant", "yo"),
        (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", "c"),
        (3, 0, "assistant", "alone"), (4, 0, None, None), (None, None, "user", "lost"),
    ]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 segment", "2 conv")
    found = {r.conv_id: r for r in chat.format_chats(table).collect()}
    assert found[1].rendered == "<|system|>\ns\n<|end|>\n<|user|>\nhi\n<|end|>\n<|assistant|>\nyo\n<|end|>\n"
    assert found[2].rendered == "<|user|>\na\nb\n<|end|>\n<|assistant|>\nc\n<|end|>\n" and found[2].merged == 1
    assert found.keys() == {1, 2, 3, 4, None}
    for row in found.values():
        assert turns(row.rendered)[:1] != ["assistant"] and len(turns(row.rendered)) == row.n_turns


def test_segments_do_not_change_the_result(spark, folder):
    table = load_table(spark, folder, "conversations")
    whole = sorted(map(tuple, chat.format_chats(table).collect()))
    cost = lambda r: r[3] * chat.MERGE + r[4] * chat.RELABEL + r[5] * chat.INSERT
    cut = sorted(map(tuple, chat.format_chats(table, segment_turns=2).collect()))
    assert [(r[0], cost(r)) for r in whole] == [(r[0], cost(r)) for r in cut]
    for row in whole:
        order = turns(row[1])
        assert all(b in {"system": ["user"], "user": ["assistant"], "assistant": ["user"]}[a] for a, b in zip(order, order[1:]))


def test_empty_table(spark):
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).collect() == []

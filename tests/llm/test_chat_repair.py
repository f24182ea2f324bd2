"""Repairs are compared with a search over all ways to relabel, merge and insert.  Chats are made up."""

import heapq
import random
from collections import defaultdict

import pytest

from formline.llm import chat_repair

LEGAL = {"start": {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}


def least_cost(roles):
    """Shortest path over (turns read, last role)."""
    best, queue = {}, [(0, 0, "start")]
    while queue:
        cost, read, last = heapq.heappop(queue)
        if (read, last) in best:
            continue
        best[read, last] = cost
        if read == len(roles) and last == "assistant":
            return cost
        for role in LEGAL[last]:
            heapq.heappush(queue, (cost + chat_repair.INSERT, read, role))
        if read < len(roles):
            label = lambda role: chat_repair.RELABEL * (roles[read] in LEGAL and roles[read] != role)
            for role in LEGAL[last]:
                heapq.heappush(queue, (cost + label(role), read + 1, role))
            if last != "start":
                heapq.heappush(queue, (cost + label(last) + chat_repair.MERGE, read + 1, last))


def check(spark, chats):
    turns = [(c, t, role, f"{c}.{t}", "x") for c, roles in chats.items() for t, role in enumerate(roles)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, pos string")
    fixed = defaultdict(list)
    for row in chat_repair.repair_chats(table).collect():
        fixed[row.conv_id].append(row)
    assert sorted(fixed) == sorted(chats)
    for conv, rows in fixed.items():
        rows.sort(key=lambda r: r.turn)
        assert [r.role for r in rows] == chats[conv]
        assert sum(r.cost for r in rows) == least_cost(chats[conv])
        text = "".join(r.rendered for r in rows)
        roles = [line[2:-2] for line in text.split("\n") if line.startswith("<|")]
        assert all(b in LEGAL[a] for a, b in zip(["start", *roles], roles)) and roles[-1] == "assistant"
        assert [line for line in text.split("\n") if line and line[0] != "<"] == [f"{conv}.{r.turn}" for r in rows]


@pytest.mark.parametrize("block", [4096, 5])
def test_cheapest_legal_chat(spark, monkeypatch, block):
    monkeypatch.setattr(chat_repair, "BLOCK_TURNS", block)  # small blocks cut conversations up
    rng = random.Random(block)
    names = ["user", "assistant", "system", "tool", None]
    check(spark, {k: rng.choices(names, [5, 5, 1, 1, 1], k=rng.randrange(1, 20)) for k in range(60)})


def test_odd_turns(spark):
    rows = [(1, 0, " User ", None), (1, 0, " User ", None), (1, None, "assistant", ""), (None, 1, "user", "hi"),
            (None, 2, None, "there")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    fixed = chat_repair.repair_chats(table).collect()
    assert len(fixed) == len(rows)
    assert sorted(r.repaired_role for r in fixed if r.conv_id is None) == ["assistant", "user"]
    assert chat_repair.repair_chats(table.limit(0)).count() == 0

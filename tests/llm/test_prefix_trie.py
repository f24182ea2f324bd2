import hashlib
import random
from collections import Counter, defaultdict

import pytest

from formline.llm import prefix_trie
from formline.llm.prefix_trie import ZFastTrie, fattest, prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, key string"


def plain_tree(conversations):
    """Every opening's row, from lists of (role, text) by conversation."""
    members, ends, below = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].add(node)
    children = Counter(node[:-1] for node in members if node)
    out = []
    for node, convs in members.items():
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x)
        listed = ",".join(map(str, sorted(ends[node])))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                    sum(not children[x] for x in below[node]), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return Counter(out)


def rows_of(conversations):
    return [(conv, turn, role, text, 0, "x") for conv, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]


def made_up_chats(count, seed, longest=7):
    """Made up for the tests: chats of few different turns, so that many openings are shared."""
    pick = random.Random(seed)
    chats = {c: [(pick.choice(["user", "bot"]), pick.choice(["a", "bé", "ccc"])) for _ in range(pick.randint(0, longest))]
             for c in range(count)}
    for c in range(0, count, 3):  # many copies of one chat
        chats[c] = [("user", "hello"), ("bot", "hello\U0001f600"), ("user", "")]
    return chats


def test_the_fattest_number():
    for low in range(40):
        for high in range(low + 1, 41):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_every_sequence_is_found_at_its_end():
    pick = random.Random(2)
    texts = {"".join(pick.choices("ab", k=pick.randint(0, 40))) for _ in range(600)} | {"a" * k for k in range(60)}
    trie = ZFastTrie()
    for text in pick.sample(sorted(texts), len(texts)):
        keys = [text[:d].encode() for d in range(len(text) + 1)]
        trie.insert({keys[-1]: (keys, [1])})
    for text in texts:
        keys = [text[:d].encode() for d in range(len(text) + 1)]
        node = trie.exit_node(keys)
        assert trie.high[node] == len(text) and trie.paths[trie.path[node]][len(text)] == keys[-1]
        assert len(trie.ends[node]) == 1
    assert len(trie.low) < 2 * len(texts)  # only where sequences part or end


def test_equals_all_openings(spark):
    chats = made_up_chats(300, 1)
    found = prefix_tree(spark.createDataFrame(rows_of(chats), SCHEMA), spark.createDataFrame(
        [(c,) for c in chats], "conv_id bigint"))
    assert Counter(map(tuple, found.collect())) == plain_tree(chats)


@pytest.mark.parametrize("piece_turns,trie_turns", [(4, 30), (3, 10_000)])
def test_long_chats_in_pieces(spark, monkeypatch, piece_turns, trie_turns):
    chats = made_up_chats(60, 4, longest=13)
    chats |= {100 + k: chats[1][:2] + [("user", "a")] * k for k in range(0, 30, 3)}
    # The functions are sent to the workers with the limits they have here.
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", piece_turns)
    monkeypatch.setattr(prefix_trie, "TRIE_TURNS", trie_turns)
    from pyspark import cloudpickle as own
    own.register_pickle_by_value(prefix_trie)
    try:
        found = prefix_tree(spark.createDataFrame(rows_of(chats), SCHEMA), spark.createDataFrame(
            [(c,) for c in chats], "conv_id bigint")).collect()
    finally:
        own.unregister_pickle_by_value(prefix_trie)
    assert Counter(map(tuple, found)) == plain_tree(chats)


def test_odd_rows(spark):
    # Made up for the test: missing numbers, roles, texts and ids, and a repeated row.
    rows = [(1, 5, "user", "late", 0, ""), (1, None, None, "first", 0, ""), (2, 0, "", "first", 0, ""),
            (2, 1, "user", None, 0, ""), (None, 0, "user", "nobody's", 0, ""), (3, 0, "", "first", 0, ""),
            (3, 0, "", "first", 0, ""), (4, 1, "a:", "b", 0, ""), (5, 1, "a", ":b", 0, "")]
    chats = {1: [("", "first"), ("user", "late")], 2: [("", "first"), ("user", "")], 3: [("", "first")] * 2,
             4: [("a:", "b")], 5: [("a", ":b")]}
    assert Counter(map(tuple, prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_tree(chats)
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0

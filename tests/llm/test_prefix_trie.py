"""The prefix tree against a plain tree, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

from reviewlens.llm.prefix_trie import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations of few different turns, so beginnings are shared at all depths."""
    rng = random.Random(seed)
    turns = [("user", "a"), ("user", "é\U0001f600"), ("assistant", "a"), ("", ""), ("usera", ""), ("user", "long " * 50)]
    chosen = [[rng.choice(turns[:rng.randint(1, 6)]) for _ in range(rng.choice([0, 1, 3, 4, 5, 8, 13]))] for _ in range(60)]
    many = [[turns[0]] * 9 + [turns[1]]] * 40 + [[turns[0]] * 7] * 5
    return dict(zip(rng.sample(range(-500, 5000), 105), chosen + many))


def test_all_nodes(spark):
    for seed in range(2):
        conversations = made_up(seed)
        rows = [(c, i * 3 if i else None, role or None, text or None, "x", None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
        random.Random(seed).shuffle(rows)
        ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
        tree = prefix_tree(spark.createDataFrame(rows + [(None, 1, "user", "a", "x", None)], SCHEMA), ids)
        assert sorted(map(tuple, tree.collect()), key=repr) == sorted(expected(conversations), key=repr)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "a", None, None)] * 2 + [(2, None, "user", "a", None, None), (2, 0, "user", "a", None, None)]
    got = sorted(tuple(r)[:5] for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 2, 0)]
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).isEmpty()
